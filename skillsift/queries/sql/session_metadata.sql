-- uses: entries
WITH scanned AS (
    SELECT * FROM entries
    WHERE entry_type IN ('user', 'assistant')
    WINDOW earlier AS (
        PARTITION BY machine, file_name ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(nullif(cwd, '')) OVER earlier = 0
        OR count(nullif(entrypoint, '')) OVER earlier = 0
), metadata AS (
    SELECT
        machine, file_name,
        first(cwd ORDER BY if(cwd <> '', line_no, NULL), line_no DESC) AS project,
        first(entrypoint ORDER BY if(entrypoint <> '', line_no, NULL), line_no DESC) AS entrypoint,
        first(git_branch ORDER BY if(git_branch <> '', line_no, NULL), line_no DESC) AS git_branch
    FROM scanned GROUP BY machine, file_name
), ids AS (
    SELECT machine, file_name, arg_min(session_id, line_no) AS session_id
    FROM entries WHERE session_id <> '' GROUP BY ALL
)
SELECT * FROM ids LEFT JOIN metadata USING (machine, file_name)
