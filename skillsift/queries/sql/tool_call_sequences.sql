-- uses: longest_files, tool_calls, extract_skill_usages
WITH runs AS (
    SELECT machine, file_name, tool_name AS tool_1,
           lead(tool_name, 1) OVER onward AS tool_2, lead(tool_name, 2) OVER onward AS tool_3
    FROM tool_calls
    JOIN longest_files USING (machine, file_name)
    ANTI JOIN extract_skill_usages USING (machine, file_name)
    WINDOW onward AS (PARTITION BY machine, file_name ORDER BY line_no, block_no)
)
SELECT tool_1, tool_2, tool_3, count(*) AS occurrences,
       count(DISTINCT (machine, file_name)) AS session_count
FROM runs WHERE tool_3 IS NOT NULL GROUP BY ALL HAVING session_count >= 2
