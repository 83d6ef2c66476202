-- uses: entries, entry_blocks
WITH blocks AS (
    SELECT b.*, session_id FROM entry_blocks b JOIN entries USING (machine, file_name, line_no)
), calls AS (
    SELECT session_id, block ->> '$.id' AS call_id, min(tool_name) AS tool_name
    FROM blocks
    WHERE entry_type = 'assistant' AND block_type = 'tool_use'
      AND json_type(block, '$.id') = 'VARCHAR'
    GROUP BY ALL
), results AS (
    SELECT session_id, block ->> '$.tool_use_id' AS call_id,
           bool_or((block ->> '$.is_error') = 'true') AS is_error
    FROM blocks
    WHERE entry_type = 'user' AND block_type = 'tool_result'
      AND json_type(block, '$.tool_use_id') = 'VARCHAR'
    GROUP BY ALL
)
SELECT tool_name, count(*) AS call_count, count(r.call_id) AS answered,
       count(*) FILTER (is_error) AS failed, failed / nullif(answered, 0) AS failure_share
FROM calls c LEFT JOIN results r
  ON r.call_id = c.call_id AND r.session_id IS NOT DISTINCT FROM c.session_id
WHERE tool_name <> '' GROUP BY tool_name
