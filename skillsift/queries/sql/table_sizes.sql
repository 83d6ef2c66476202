-- The number of rows in each of the four session tables.
SELECT 'agent_sessions' AS table_name, count(*) AS row_count FROM agent_sessions
UNION ALL SELECT 'skill_usages', count(*) FROM skill_usages
UNION ALL SELECT 'tool_usages', count(*) FROM tool_usages
UNION ALL SELECT 'user_intents', count(*) FROM user_intents
