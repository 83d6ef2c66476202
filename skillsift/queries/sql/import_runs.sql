-- The dates on which sessions were imported.
SELECT (imported_at AT TIME ZONE 'UTC')::DATE AS run_date, count(*) AS new_sessions,
       row_number() OVER (ORDER BY run_date) AS run_no
FROM agent_sessions GROUP BY run_date
