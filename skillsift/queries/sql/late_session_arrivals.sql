SELECT run_date, count(*) AS session_count, count(*) - count(delay) AS undated,
       count(*) FILTER (delay < 0) AS from_future, count(*) FILTER (delay > 48 * 3600) AS late,
       count(*) FILTER (delay >= 720 * 3600) AS never_analysed,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM (
    SELECT (imported_at AT TIME ZONE 'UTC')::DATE AS run_date,
           (epoch_us(imported_at) - epoch_us(started_at)) / 1e6 AS delay
    FROM agent_sessions
)
GROUP BY ALL
