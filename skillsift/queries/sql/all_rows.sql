-- The rows of the four session tables in one shape.
SELECT 'agent_sessions' AS table_name, session_id, '' AS second_key FROM agent_sessions
UNION ALL SELECT 'skill_usages', session_id, skill_name FROM skill_usages
UNION ALL SELECT 'tool_usages', session_id, tool_name FROM tool_usages
UNION ALL SELECT 'user_intents', session_id, turn_index::VARCHAR FROM user_intents
