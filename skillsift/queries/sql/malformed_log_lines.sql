-- uses: pending_lines, entries, entry_blocks, chosen_blocks, session_titles
WITH examined AS (
    SELECT machine, file_name, line_no FROM entries WHERE entry_type IN ('user', 'assistant')
    UNION SELECT machine, file_name, line_no FROM session_titles
), findings AS (
    SELECT machine, file_name, line_no, 1 AS precedence, 'not_object' AS reason
    FROM pending_lines WHERE json_type(value) <> 'OBJECT'
    UNION ALL
    SELECT machine, file_name, line_no, 2, 'bad_timestamp'
    FROM entries WHERE json_type(value, '$.timestamp') NOT IN ('VARCHAR', 'NULL')
    UNION ALL
    SELECT machine, file_name, line_no, 3, 'bad_content'
    FROM entries JOIN examined USING (machine, file_name, line_no)
    WHERE json_type(value, '$.message.content') NOT IN ('VARCHAR', 'ARRAY', 'OBJECT')
    UNION ALL
    SELECT machine, file_name, line_no, 4, 'bad_text'
    FROM chosen_blocks JOIN examined USING (machine, file_name, line_no)
    WHERE json_type(block, '$.text') <> 'VARCHAR'
    UNION ALL
    SELECT machine, file_name, line_no, 5, 'bad_call'
    FROM entry_blocks
    WHERE entry_type = 'assistant' AND block_type = 'tool_use'
      AND (json_type(block, '$.name') IN ('ARRAY', 'OBJECT')
           OR tool_name = 'Skill' AND (json_type(block, '$.input') <> 'OBJECT'
                                       OR json_type(block, '$.input.skill') IN ('ARRAY', 'OBJECT')))
)
SELECT machine, file_name, line_no, arg_min(reason, precedence) AS reason
FROM findings GROUP BY ALL
