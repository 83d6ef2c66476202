-- The file with the most turns of each session.
-- uses: session_metadata, session_bounds
SELECT machine, file_name
FROM session_metadata JOIN session_bounds USING (machine, file_name)
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY turn_count DESC, machine, file_name) = 1
