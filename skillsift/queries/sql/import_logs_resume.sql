-- uses: usable_files, stored_totals
SELECT session_id, 0::BIGINT AS run_no, * EXCLUDE (session_id) FROM stored_totals
UNION ALL
SELECT session_id, if(received_at < TIMESTAMPTZ '2025-07-08 03:00:00+00', 1, 2) AS run_no,
       source_file, turn_count, skill_calls, tool_calls, intent_count
FROM usable_files ANTI JOIN agent_sessions USING (session_id)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY run_no, machine, file_name) = 1
