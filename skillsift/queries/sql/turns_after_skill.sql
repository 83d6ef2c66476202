-- uses: longest_files, tool_calls, numbered_turns
WITH first_uses AS (
    SELECT machine, file_name, skill_name, min(line_no) AS first_line
    FROM tool_calls JOIN longest_files USING (machine, file_name)
    WHERE skill_name <> 'skill-manager' GROUP BY ALL
), per_session AS (
    SELECT u.*, count(t.line_no) AS turns, count(intent_text) AS follow_ups
    FROM first_uses u LEFT JOIN numbered_turns t
      ON t.machine = u.machine AND t.file_name = u.file_name AND t.line_no > first_line
    GROUP BY ALL
)
SELECT skill_name, count(*) AS session_count, avg(turns) AS avg_turns_after,
       avg(follow_ups) AS avg_follow_ups, max(turns) AS max_turns_after
FROM per_session GROUP BY ALL
