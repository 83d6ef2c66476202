-- uses: session_metadata, stored_totals
WITH asked AS (
    SELECT received_at::DATE AS batch_date, session_id, count(*) AS file_count
    FROM session_metadata JOIN log_files USING (machine, file_name) GROUP BY ALL
)
SELECT batch_date, a.session_id, file_count, s.session_id IS NOT NULL AS is_stored, s.source_file,
       s.started_at, s.turn_count, skill_calls, tool_calls, intent_count
FROM asked a
LEFT JOIN agent_sessions s ON a.session_id = s.session_id
LEFT JOIN stored_totals t ON a.session_id = t.session_id
