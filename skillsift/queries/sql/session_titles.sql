-- uses: entries, chosen_blocks
SELECT
    machine, file_name, line_no,
    nullif(left(coalesce(
        nullif(b.text, ''),
            if(json_type(value, '$.message.title') = 'VARCHAR', value ->> '$.message.title', NULL)
    ), 200), '') AS title
FROM entries e LEFT JOIN chosen_blocks b USING (machine, file_name, line_no)
WHERE e.entry_type = 'ai-title'
QUALIFY row_number() OVER (PARTITION BY machine, file_name ORDER BY line_no) = 1
