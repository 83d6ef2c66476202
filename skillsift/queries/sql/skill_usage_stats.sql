-- uses: recent_skill_uses
SELECT row_number() OVER (ORDER BY sum(invocation_count) DESC, skill_name) AS rank_no, skill_name,
       sum(invocation_count)::BIGINT AS total_invocations,
       count(DISTINCT session_id) AS session_count
FROM recent_skill_uses GROUP BY skill_name
