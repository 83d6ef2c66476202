-- uses: numbered_turns
SELECT * EXCLUDE (line_no) FROM numbered_turns WHERE intent_text IS NOT NULL
