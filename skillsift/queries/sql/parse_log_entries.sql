-- uses: entries, pending_lines
SELECT machine, file_name, line_no, entry_type, session_id, cwd, entrypoint, git_branch,
       timestamp_text, len(blocks) AS block_count
FROM entries ANTI JOIN (FROM pending_lines WHERE text IS NULL) USING (machine, file_name)
