-- uses: skill_names, recent_skill_uses
SELECT file_path, full_name, count(DISTINCT session_id) AS past_sessions,
       max(started_at) AS last_used_at, if(past_sessions = 0, 'never_used', 'lapsed') AS verdict
FROM skill_names
LEFT JOIN (FROM skill_usages JOIN agent_sessions USING (session_id)) USING (skill_name)
WHERE full_name <> 'skill-manager'
  AND file_path NOT IN (SELECT file_path FROM skill_names JOIN recent_skill_uses USING (skill_name))
GROUP BY file_path, full_name
