-- uses: sessions_by_run
WITH ranked AS (
    SELECT run_no, run_date,
           row_number() OVER (PARTITION BY run_no ORDER BY count(*) DESC, project_name) AS rank_no,
           project_name, count(*) AS session_count
    FROM sessions_by_run WHERE is_skillless AND turn_count > 3 AND project IS NOT NULL
    GROUP BY run_no, run_date, project_name HAVING count(*) >= 2 QUALIFY rank_no <= 20
)
SELECT r.* EXCLUDE (run_no), earlier.rank_no AS previous_rank
FROM ranked r LEFT JOIN ranked earlier
  ON earlier.run_no = r.run_no - 1 AND earlier.project_name = r.project_name
