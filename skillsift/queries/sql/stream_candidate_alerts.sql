-- uses: qualifying_sessions
SELECT project_name, if(nth = 2, 'medium', 'high') AS priority, session_id,
       imported_at AS alerted_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY project_name ORDER BY imported_at, session_id) AS nth
    FROM qualifying_sessions WHERE project IS NOT NULL
)
WHERE nth IN (2, 3)
