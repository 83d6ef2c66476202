-- Every run with each session that it had in view.
-- uses: import_runs, sessions_with_names
SELECT * FROM import_runs LEFT JOIN sessions_with_names
  ON (imported_at AT TIME ZONE 'UTC')::DATE <= run_date
 AND started_at AT TIME ZONE 'UTC' > run_date - 30 + INTERVAL 3 HOURS
