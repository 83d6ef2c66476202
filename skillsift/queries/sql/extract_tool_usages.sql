-- uses: tool_calls
SELECT machine, file_name, tool_name, count(*) AS use_count FROM tool_calls GROUP BY ALL
