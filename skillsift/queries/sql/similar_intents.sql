-- uses: eligible_intents, similar_signatures
WITH wordings AS (
    SELECT signature, list(DISTINCT session_id) AS sessions FROM eligible_intents GROUP BY ALL
)
SELECT p.*, len(a.sessions) AS sessions_a, len(b.sessions) AS sessions_b
FROM similar_signatures p
JOIN wordings a ON a.signature = signature_a
JOIN wordings b ON b.signature = signature_b
WHERE signature_a < signature_b AND list_unique(a.sessions || b.sessions) >= 2
