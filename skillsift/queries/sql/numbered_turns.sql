-- Every user entry with its number in the file and what was typed, if anything.
-- uses: entries, chosen_blocks
SELECT machine, file_name, line_no,
       row_number() OVER (PARTITION BY machine, file_name ORDER BY line_no) AS turn_index,
       nullif(left(stripped, 300), '') AS intent_text, instant AS sent_at
FROM entries e LEFT JOIN chosen_blocks USING (machine, file_name, line_no)
WHERE e.entry_type = 'user'
