-- uses: all_rows, table_sizes
SELECT table_name, rule_name, row_count AS checked_rows, violations
FROM (
    SELECT table_name, 'duplicate_key' AS rule_name,
           row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM all_rows) r
                        WHERE r.table_name = t.table_name) AS violations
    FROM table_sizes t
    UNION ALL
    SELECT table_name, 'null_required',
           (SELECT count(*) FROM all_rows r
            WHERE r.table_name = t.table_name AND (session_id IS NULL OR second_key IS NULL))
    FROM table_sizes t WHERE table_name <> 'agent_sessions'
    UNION ALL
    SELECT table_name, 'orphan',
           (SELECT count(*) FROM all_rows r ANTI JOIN agent_sessions USING (session_id)
            WHERE r.table_name = t.table_name)
    FROM table_sizes t WHERE table_name <> 'agent_sessions'
    UNION ALL
    SELECT 'agent_sessions', 'null_required', count(*) FROM agent_sessions
    WHERE session_id IS NULL OR machine IS NULL OR source_file IS NULL
    UNION ALL
    SELECT 'agent_sessions', 'ends_before_start', count(*) FROM agent_sessions
    WHERE ended_at < started_at
    UNION ALL
    SELECT 'user_intents', 'turn_out_of_range', count(*)
    FROM user_intents JOIN agent_sessions USING (session_id)
    WHERE turn_index NOT BETWEEN 1 AND turn_count
) JOIN table_sizes USING (table_name)
