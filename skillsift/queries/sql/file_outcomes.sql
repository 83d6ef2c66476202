-- uses: file_defects
SELECT
    machine, file_name,
    CASE WHEN defect IS NOT NULL THEN defect
         WHEN session_id IN (SELECT session_id FROM agent_sessions) THEN 'duplicate'
         WHEN row_number() OVER (PARTITION BY session_id, defect ORDER BY machine, file_name) > 1
             THEN 'duplicate'
         ELSE 'imported' END AS status,
    if(defect IS NULL, session_id, NULL) AS session_id, line_count, broken_lines
FROM file_defects
