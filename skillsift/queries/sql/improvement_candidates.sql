-- uses: recent_skill_uses
SELECT row_number() OVER (ORDER BY avg_turns DESC, skill_name) AS rank_no, *
FROM (
    SELECT skill_name, round(10 * sum(turn_count) / count(*)) / 10 AS avg_turns,
           count(*) AS usage_count, max(turn_count) AS max_turns
    FROM recent_skill_uses GROUP BY skill_name
)
