-- uses: distinct_entries
SELECT session_id, count(*) AS entry_count, count(*) FILTER (entry_type = 'user') AS turn_count,
       min(instant) AS started_at, max(instant) AS ended_at,
       session_id IN (SELECT session_id FROM agent_sessions) AS already_stored
FROM distinct_entries WHERE session_id <> '' GROUP BY session_id
