-- Each pending file with what keeps it from being imported, if anything.
-- uses: pending_lines, malformed_log_lines, session_metadata
WITH counts AS (
    SELECT machine, file_name, received_at, count(line_no) AS line_count,
           count(text) AS decodable_lines, count(value) AS json_lines,
           count(*) FILTER (text = '') AS blank_lines
    FROM log_files LEFT JOIN pending_lines USING (machine, file_name)
    WHERE machine <> 'processed' AND file_name LIKE '%.jsonl' AND file_name NOT LIKE '%/%'
    GROUP BY ALL
)
SELECT
    machine, file_name, received_at, session_id, line_count,
    line_count - json_lines - blank_lines AS broken_lines,
    CASE WHEN decodable_lines < line_count THEN 'bad_encoding'
         WHEN json_lines = 0 THEN 'empty'
         WHEN (machine, file_name) IN (SELECT (machine, file_name) FROM malformed_log_lines)
             THEN 'malformed'
         WHEN session_id IS NULL THEN 'no_session_id' END AS defect
FROM counts LEFT JOIN session_metadata USING (machine, file_name)
