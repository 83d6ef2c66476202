-- uses: usable_files
SELECT session_id, source_file, received_at, project, started_at, turn_count,
       skill_calls, tool_calls, intent_count
FROM usable_files ANTI JOIN agent_sessions USING (session_id)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at, machine, file_name) = 1
