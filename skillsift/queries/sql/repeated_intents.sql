-- uses: eligible_intents
SELECT project_name, signature, count(DISTINCT session_id) AS session_count,
       CASE WHEN session_count >= 3 THEN 'high' WHEN session_count = 2 THEN 'medium' ELSE 'low' END
           AS priority,
       min(intent_text) AS example_text, max(started_at) AS last_seen_at
FROM eligible_intents WHERE project IS NOT NULL AND len(words) > 0 GROUP BY project_name, signature
