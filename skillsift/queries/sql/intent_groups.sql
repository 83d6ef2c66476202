-- uses: eligible_intents, similar_signatures
WITH RECURSIVE reachable AS (
    SELECT signature_a AS signature, signature_b AS other FROM similar_signatures
    UNION SELECT signature, signature_b FROM reachable JOIN similar_signatures
        ON signature_a = other
), labels AS (
    SELECT signature, min(other) AS group_id FROM reachable GROUP BY ALL
)
SELECT session_id, turn_index, group_id,
       count(DISTINCT session_id) OVER (PARTITION BY group_id) AS group_sessions,
       if(group_sessions >= 3, 'high', 'medium') AS priority
FROM eligible_intents JOIN labels USING (signature) QUALIFY group_sessions >= 2
