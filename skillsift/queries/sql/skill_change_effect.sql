-- uses: skill_catalog
SELECT file_path, full_name, modified_at,
       count(*) FILTER (started_at < modified_at) AS sessions_before,
       count(*) FILTER (started_at >= modified_at) AS sessions_after,
       avg(turn_count) FILTER (started_at < modified_at) AS avg_turns_before,
       avg(turn_count) FILTER (started_at >= modified_at) AS avg_turns_after
FROM skill_catalog
JOIN skill_files USING (file_path)
LEFT JOIN (FROM skill_usages JOIN agent_sessions USING (session_id))
  ON skill_name = full_name
 AND started_at >= modified_at - INTERVAL 720 HOURS
     AND started_at < modified_at + INTERVAL 720 HOURS
WHERE full_name <> 'skill-manager' GROUP BY ALL
