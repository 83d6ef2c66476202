-- The text block that counts in each user entry and title entry.
-- uses: entry_blocks
SELECT * FROM entry_blocks
WHERE block_type = 'text'
  AND (entry_type = 'ai-title'
       OR entry_type = 'user' AND NOT (stripped ^@ '<ide_' OR stripped ^@ '<system'))
QUALIFY row_number() OVER (PARTITION BY machine, file_name, line_no ORDER BY block_no) = 1
