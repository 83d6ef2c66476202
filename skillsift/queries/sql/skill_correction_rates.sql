-- uses: recent_sessions
WITH follow_ups AS (
    SELECT * FROM user_intents WHERE intent_text IS NOT NULL
    QUALIFY turn_index > min(turn_index) OVER (PARTITION BY session_id)
)
SELECT skill_name, count(DISTINCT session_id) AS session_count, count(*) AS follow_ups,
       count(*) FILTER (regexp_matches(
           intent_text,
           '(?i)^((no|nope|wait|stop|wrong)( *[,.!:;]| *$| - )'
           || '|(actually|instead|undo|not like that|stop and|stop that)\b'
           || '|(revert|roll back) (that|this|it|the last|your)\b'
           || '|(that|this|it)(''s|’s| is| was) (wrong|not|incorrect)\b'
           || '|(that|this|it) (did|does)( not|n''t|n’t)\b|違う|いや|そうじゃ|やり直)'
       )) AS corrections,
       corrections / count(*) AS correction_share
FROM recent_sessions JOIN follow_ups USING (session_id) LEFT JOIN skill_usages USING (session_id)
GROUP BY skill_name
