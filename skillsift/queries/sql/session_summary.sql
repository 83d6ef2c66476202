-- uses: recent_sessions
SELECT count(*) AS total_sessions, count(DISTINCT project) AS unique_projects,
       count(DISTINCT machine) AS unique_machines
FROM recent_sessions
