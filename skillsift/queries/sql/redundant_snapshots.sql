-- uses: session_metadata
WITH files AS (
    SELECT machine, file_name, session_id, list(raw_line ORDER BY line_no) AS lines
    FROM session_metadata JOIN log_lines USING (machine, file_name) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY session_id ORDER BY len(lines) DESC, machine, file_name
    ) AS place
    FROM files
), compared AS (
    SELECT
        copy.machine, copy.file_name, session_id,
        fullest.machine || '/' || fullest.file_name AS fullest_file,
        len(copy.lines) AS line_count, len(fullest.lines) AS fullest_lines,
        list_position(
            list_transform(copy.lines, lambda line, i: line = fullest.lines[i]) || [false], false
        )::BIGINT - 1 AS common_lines
    FROM ranked copy JOIN ranked fullest USING (session_id)
    WHERE copy.place > 1 AND fullest.place = 1
)
SELECT * EXCLUDE (fullest_lines),
       CASE common_lines WHEN fullest_lines THEN 'identical' WHEN line_count THEN 'prefix'
                         ELSE 'diverged' END AS relation
FROM compared
