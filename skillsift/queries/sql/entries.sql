-- The lines that are JSON objects, with their string fields, instant and blocks.
-- uses: pending_lines
SELECT
    machine, file_name, line_no, raw_line, value,
    if(json_type(value, '$.type') = 'VARCHAR', value ->> '$.type', NULL) AS entry_type,
    if(json_type(value, '$.sessionId') = 'VARCHAR', value ->> '$.sessionId', NULL) AS session_id,
    if(json_type(value, '$.cwd') = 'VARCHAR', value ->> '$.cwd', NULL) AS cwd,
    if(json_type(value, '$.entrypoint') = 'VARCHAR', value ->> '$.entrypoint', NULL) AS entrypoint,
    if(json_type(value, '$.gitBranch') = 'VARCHAR', value ->> '$.gitBranch', NULL) AS git_branch,
    if(json_type(value, '$.timestamp') = 'VARCHAR', value ->> '$.timestamp', NULL)
        AS timestamp_text,
    CASE WHEN regexp_full_match(
        timestamp_text, '\d{4}-?\d\d-?\d\dT\d\d:?\d\d(:?\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)'
    ) THEN try_cast(replace(regexp_replace(
        timestamp_text, '^(\d{4})-?(\d\d)-?(\d\dT\d\d):?(\d\d):?(\d*)[.,]?(\d*)', '\1-\2-\3:\4:\5.\60'
    ), ':.', ':00.') AS TIMESTAMPTZ) END AS instant,
    list_filter(
        json_extract(value, '$.message.content[*]'), lambda b: json_type(b) = 'OBJECT'
    ) AS blocks
FROM pending_lines
WHERE json_type(value) = 'OBJECT'
