-- uses: sessions_by_run
SELECT run_date, new_sessions, count(session_id) AS total_sessions,
       count(*) FILTER (is_skillless) AS skillless_sessions,
       count(DISTINCT project) AS unique_projects, count(DISTINCT machine) AS unique_machines
FROM sessions_by_run GROUP BY ALL
