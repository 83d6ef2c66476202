-- uses: recent_skill_uses, skill_names
SELECT skill_name, count(*) AS session_count, sum(invocation_count)::BIGINT AS total_invocations,
       count(DISTINCT machine) AS machine_count, max(started_at) AS last_used_at,
       (SELECT count(DISTINCT i.machine) FROM installed_skills i WHERE i.skill_name = u.skill_name)
           AS installed_machines
FROM recent_skill_uses u ANTI JOIN skill_names USING (skill_name)
WHERE skill_name <> 'skill-manager' GROUP BY skill_name
