WITH amounts AS (
    SELECT 'agent_sessions' AS table_name, session_id, turn_count AS amount FROM agent_sessions
    UNION ALL SELECT 'skill_usages', session_id, invocation_count FROM skill_usages
    UNION ALL SELECT 'tool_usages', session_id, use_count FROM tool_usages
    UNION ALL SELECT 'user_intents', session_id, coalesce(length(intent_text), 0) FROM user_intents
)
SELECT table_name,
       CASE WHEN s.session_id IS NULL THEN 'orphan' WHEN started_at IS NULL THEN 'undated'
            ELSE 'dated' END AS section,
       started_at::DATE AS started_date, count(*) AS row_count,
       count(DISTINCT a.session_id) AS session_count, sum(amount)::BIGINT AS amount
FROM amounts a LEFT JOIN agent_sessions s ON a.session_id = s.session_id GROUP BY ALL
