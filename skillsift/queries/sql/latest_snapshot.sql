SELECT
    machine, count(*) OVER (PARTITION BY machine) AS file_count, file_name, received_at,
    CASE WHEN file_name = machine || regexp_extract(file_name, '_\d{8}_\d{6}\.jsonl$')
         THEN try_strptime(right(file_name, 21), '%Y%m%d_%H%M%S.jsonl') END AS named_time
FROM log_files
WHERE machine <> 'processed' AND file_name LIKE '%.jsonl' AND file_name NOT LIKE '%/%'
QUALIFY row_number() OVER (PARTITION BY machine ORDER BY received_at DESC, file_name DESC) = 1
