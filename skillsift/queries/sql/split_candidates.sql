-- uses: recent_skill_uses, opening_intents
WITH RECURSIVE openings AS (
    SELECT skill_name, session_id, words
    FROM recent_skill_uses JOIN opening_intents USING (session_id) WHERE len(words) > 0
), links AS (
    SELECT skill_name, a.session_id, b.session_id AS other
    FROM openings a JOIN openings b USING (skill_name)
    WHERE len(list_intersect(a.words, b.words)) / list_unique(a.words || b.words) >= 0.6
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.skill_name, r.session_id, l.other
    FROM reachable r JOIN links l ON l.skill_name = r.skill_name AND l.session_id = r.other
), purposes AS (
    SELECT DISTINCT skill_name, min(other) AS purpose, count(*) AS sessions
    FROM reachable GROUP BY skill_name, session_id HAVING count(*) >= 2
)
SELECT skill_name, count(DISTINCT session_id) AS session_count,
       count(DISTINCT project_name) AS project_count, count(DISTINCT purpose) AS purpose_count,
       coalesce(max(sessions), 0) AS largest_purpose, purpose_count >= 2 AS is_candidate
FROM recent_skill_uses LEFT JOIN purposes USING (skill_name)
WHERE skill_name <> 'skill-manager' GROUP BY skill_name
