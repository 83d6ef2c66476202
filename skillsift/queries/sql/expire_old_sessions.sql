-- uses: all_rows, table_sizes
SELECT
    table_name, row_count AS rows_before,
    count(*) FILTER (coalesce(started_at, imported_at) <= TIMESTAMPTZ '2025-04-02 03:00:00+00')
        AS rows_expired,
    count(r.session_id) - count(s.session_id) AS rows_orphaned,
    rows_before - rows_expired - rows_orphaned AS rows_after
FROM table_sizes
LEFT JOIN all_rows r USING (table_name)
LEFT JOIN agent_sessions s ON s.session_id = r.session_id
GROUP BY table_name, row_count
