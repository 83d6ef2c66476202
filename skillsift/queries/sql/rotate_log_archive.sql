WITH remaining AS (
    SELECT *, row_number() OVER (
        PARTITION BY raw_line ORDER BY received_at, machine, file_name, line_no
    ) AS copy_no
    FROM log_files LEFT JOIN log_lines USING (machine, file_name)
    WHERE received_at > TIMESTAMPTZ '2025-07-08 03:00:00+00'
), restored AS (
    SELECT machine, file_name, count(line_no) AS line_count,
           unhex(coalesce(string_agg(hex(raw_line) || '0A', '' ORDER BY line_no), '')) AS content,
           count(line_no) FILTER (copy_no = 1) AS own_lines
    FROM remaining GROUP BY ALL
)
SELECT machine, file_name, line_count, octet_length(content) AS byte_count,
       sha256(content) AS content_sha256, own_lines
FROM restored
