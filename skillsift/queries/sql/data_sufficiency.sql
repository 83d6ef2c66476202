-- uses: sessions_with_names, recent_sessions
SELECT *, recent_sessions >= 10 AS sufficient
FROM (
    SELECT 'all' AS scope, '' AS scope_name, count(*) AS recent_sessions FROM recent_sessions
    UNION ALL
    SELECT 'machine', s.machine, count(r.machine)
    FROM sessions_with_names s LEFT JOIN recent_sessions r USING (session_id) GROUP BY ALL
    UNION ALL
    SELECT 'project', s.project_name, count(r.machine)
    FROM sessions_with_names s LEFT JOIN recent_sessions r USING (session_id)
    WHERE s.project IS NOT NULL GROUP BY ALL
)
