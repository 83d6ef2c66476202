SELECT
    machine, file_name, machine || '/' || file_name AS source_file,
    CASE WHEN machine <> 'processed' AND file_name LIKE '%.jsonl' AND file_name NOT LIKE '%/%'
             THEN 'pending'
         WHEN machine = 'processed' OR file_name ^@ 'processed/' THEN 'archived'
         ELSE 'ignored' END AS status,
    CASE WHEN status = 'pending'
         THEN row_number() OVER (PARTITION BY status ORDER BY machine, file_name) END AS visit_no,
    count(line_no) AS line_count,
    coalesce(sum(octet_length(raw_line)), 0)::BIGINT AS byte_count
FROM log_files LEFT JOIN log_lines USING (machine, file_name)
GROUP BY machine, file_name
