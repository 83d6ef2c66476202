-- uses: skill_usage_stats, skill_names
SELECT u.skill_name, min(n.skill_name) AS intended_name, session_count,
       min(n.skill_name) NOT IN (SELECT skill_name FROM skill_usage_stats) AS looks_unused
FROM skill_usage_stats u
JOIN skill_names n ON lower(trim(n.skill_name, ' /')) = lower(trim(u.skill_name, ' /'))
WHERE u.skill_name NOT IN (SELECT skill_name FROM skill_names)
GROUP BY u.skill_name, session_count
