-- uses: qualifying_sessions, eligible_intents
SELECT
    project_name, count(*) AS session_count, count(DISTINCT machine) AS machine_count,
    ARRAY(SELECT intent_text FROM eligible_intents i WHERE i.project_name = s.project_name
          ORDER BY i.started_at DESC, i.session_id, i.turn_index)[:30] AS intents,
    ARRAY(SELECT tool_name FROM qualifying_sessions t JOIN tool_usages USING (session_id)
          WHERE t.project_name = s.project_name
          GROUP BY tool_name ORDER BY sum(use_count) DESC, tool_name)[:10] AS top_tools
FROM qualifying_sessions s WHERE project IS NOT NULL GROUP BY project_name HAVING count(*) >= 2
