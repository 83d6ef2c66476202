-- uses: registration_status
SELECT
    c.machine, c.project,
    count(*) FILTER (status = 'registered' AND r.project IS NULL) AS global_skills,
    count(*) FILTER (status = 'registered' AND r.project IS NOT NULL) AS project_skills,
    count(*) FILTER (status = 'unregistered') AS unregistered_skills,
    count(*) FILTER (status = 'dangling') AS dangling_links,
    (SELECT max(received_at) FROM log_files f WHERE f.machine = c.machine) AS last_log_at,
    (SELECT max(started_at) FROM agent_sessions s
     WHERE s.machine = c.machine AND s.project = c.project) AS last_session_at
FROM project_checkouts c LEFT JOIN registration_status r
  ON r.machine = c.machine AND coalesce(r.project = c.project, true)
GROUP BY c.machine, c.project
