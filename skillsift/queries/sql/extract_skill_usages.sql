-- uses: tool_calls
SELECT machine, file_name, skill_name, count(*) AS invocation_count
FROM tool_calls WHERE skill_name IS NOT NULL GROUP BY ALL
