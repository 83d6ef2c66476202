-- uses: recent_skill_uses
WITH uses AS (
    SELECT session_id, skill_name, count(*) OVER (PARTITION BY skill_name) AS sessions
    FROM recent_skill_uses WHERE skill_name <> 'skill-manager'
)
SELECT a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS together,
       a.sessions AS sessions_a, b.sessions AS sessions_b,
       together / sessions_a AS confidence_a, together / sessions_b AS confidence_b,
       together >= 2 AND confidence_a >= 0.8 AND confidence_b >= 0.8 AS always_together
FROM uses a JOIN uses b ON a.session_id = b.session_id AND a.skill_name < b.skill_name
GROUP BY skill_a, skill_b, sessions_a, sessions_b
