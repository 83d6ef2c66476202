-- uses: usable_files
SELECT * EXCLUDE (file_name, received_at)
FROM usable_files ANTI JOIN agent_sessions USING (session_id)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY machine, file_name) = 1
