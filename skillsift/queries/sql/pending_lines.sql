-- The lines of pending files: stripped text (null if undecodable) and JSON value (null if none).
-- Passing through VARIANT leaves only the last of a repeated key.
SELECT *, CASE WHEN json_valid(text) THEN coalesce(text::JSON::VARIANT::JSON, 'null') END AS value
FROM (
    SELECT *, regexp_replace(try(decode(raw_line)),
           '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text
    FROM log_lines
    WHERE machine <> 'processed' AND file_name LIKE '%.jsonl' AND file_name NOT LIKE '%/%'
)
