-- Each stored session with the totals of its child rows.
SELECT
    session_id, source_file, turn_count,
    (SELECT coalesce(sum(invocation_count), 0)::BIGINT FROM skill_usages c
     WHERE c.session_id = s.session_id) AS skill_calls,
    (SELECT coalesce(sum(use_count), 0)::BIGINT FROM tool_usages c
     WHERE c.session_id = s.session_id) AS tool_calls,
    (SELECT count(*) FROM user_intents c WHERE c.session_id = s.session_id) AS intent_count
FROM agent_sessions s
