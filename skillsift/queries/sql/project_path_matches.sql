-- uses: candidate_sessions, project_candidates, qualifying_sessions
SELECT project_name, project,
       if(count(DISTINCT relation) = 2, 'both', min(relation)) AS relation,
       count(DISTINCT session_id) AS session_count
FROM (
    SELECT c.project_name, project, session_id, 'pattern_only' AS relation
    FROM candidate_sessions c JOIN qualifying_sessions USING (session_id)
    UNION ALL
    SELECT project_name, project, session_id, 'name_only'
    FROM project_candidates JOIN qualifying_sessions USING (project_name)
)
GROUP BY project_name, project
