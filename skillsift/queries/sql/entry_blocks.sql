-- One row per block of an entry.
-- uses: entries
SELECT
    *,
    if(json_type(block, '$.type') = 'VARCHAR', block ->> '$.type', NULL) AS block_type,
    if(json_type(block, '$.text') = 'VARCHAR', block ->> '$.text', NULL) AS text,
    if(json_type(block, '$.name') = 'VARCHAR', block ->> '$.name', NULL) AS tool_name,
    if(json_type(block, '$.input.skill') = 'VARCHAR', block ->> '$.input.skill', NULL)
        AS skill_name,
    regexp_replace(coalesce(text, ''),
        '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') AS stripped
FROM (
    SELECT machine, file_name, line_no, entry_type,
           unnest(blocks) AS block, generate_subscripts(blocks, 1) AS block_no
    FROM entries
)
