SELECT window_end, skill_name, count(*) AS session_count,
       sum(invocation_count)::BIGINT AS total_invocations,
       avg(turn_count) AS avg_turns, max(turn_count) AS max_turns
FROM (
    SELECT *, ((started_at AT TIME ZONE 'UTC')::DATE + unnest(range(32))::INT + INTERVAL 3 HOURS)
        AT TIME ZONE 'UTC' AS window_end
    FROM agent_sessions JOIN skill_usages USING (session_id)
)
WHERE started_at > window_end - INTERVAL 720 HOURS AND started_at <= window_end
GROUP BY ALL
