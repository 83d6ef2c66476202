-- uses: usable_files
SELECT session_id, source_file, received_at, project, started_at, turn_count,
       skill_calls, tool_calls, intent_count
FROM usable_files
WHERE received_at > TIMESTAMPTZ '2025-04-16 03:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY turn_count DESC, received_at DESC, machine, file_name
) = 1
