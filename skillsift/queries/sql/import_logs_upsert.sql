-- uses: usable_files, stored_totals
SELECT session_id, action, source_file, turn_count, skill_calls, tool_calls, intent_count
FROM (
    SELECT *, 'kept' AS action FROM stored_totals
    UNION ALL BY NAME
    SELECT *, if(session_id IN (SELECT session_id FROM agent_sessions), 'updated', 'inserted')
           AS action
    FROM usable_files
)
QUALIFY row_number() OVER (
    PARTITION BY session_id
    ORDER BY turn_count DESC, action = 'kept' DESC, received_at DESC, machine, file_name
) = 1
