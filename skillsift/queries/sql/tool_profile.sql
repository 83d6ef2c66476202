-- uses: recent_sessions
SELECT *, total_uses / nullif(sum(total_uses) OVER project, 0) AS tool_share,
       2 * sum(if(tool_name IN ('Bash', 'Edit'), total_uses, 0)) OVER project
           > sum(total_uses) OVER project AS code_fixing
FROM (
    SELECT project_name, tool_name, sum(use_count)::BIGINT AS total_uses
    FROM recent_sessions JOIN tool_usages USING (session_id)
    WHERE is_skillless AND project IS NOT NULL GROUP BY ALL
)
WINDOW project AS (PARTITION BY project_name)
