-- The tool calls of assistant entries, and the skill that each invokes, if any.
-- uses: entry_blocks
SELECT machine, file_name, line_no, block_no, tool_name,
       if(tool_name = 'Skill', nullif(skill_name, ''), NULL) AS skill_name
FROM entry_blocks
WHERE entry_type = 'assistant' AND block_type = 'tool_use' AND tool_name <> ''
