-- uses: intent_groups, recent_sessions
WITH members AS (
    SELECT DISTINCT group_id, session_id, project_name, namespaces
    FROM intent_groups
    JOIN recent_sessions USING (session_id)
    LEFT JOIN project_checkouts USING (machine, project)
), best AS (
    SELECT group_id, namespace, count(DISTINCT session_id) AS sessions
    FROM (SELECT *, unnest(namespaces) AS namespace FROM members) WHERE namespace IS NOT NULL
    GROUP BY group_id, namespace
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY sessions DESC, namespace) = 1
)
SELECT group_id, count(*) AS group_sessions, count(DISTINCT project_name) AS project_count,
       namespace AS best_namespace, coalesce(sessions, 0) AS declaring_sessions,
       if(declaring_sessions > group_sessions / 2, 'namespace', 'global') AS placement
FROM members LEFT JOIN best USING (group_id) GROUP BY group_id, namespace, sessions
