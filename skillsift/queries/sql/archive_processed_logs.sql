-- uses: scan_log_tree, file_defects
SELECT machine, new_name AS file_name, moved, received_at, line_count, byte_count
FROM (
    SELECT s.*, f.received_at, status = 'pending' AND defect IS DISTINCT FROM 'malformed' AS moved,
           if(moved, 'processed/', '') || file_name AS new_name
    FROM scan_log_tree s
    JOIN log_files f USING (machine, file_name)
    LEFT JOIN file_defects USING (machine, file_name)
)
QUALIFY row_number() OVER (PARTITION BY machine, new_name ORDER BY moved DESC) = 1
