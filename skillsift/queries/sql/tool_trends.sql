-- uses: recent_sessions
SELECT row_number() OVER (ORDER BY sum(use_count) DESC, project NULLS FIRST, tool_name) AS rank_no,
       project, tool_name, sum(use_count)::BIGINT AS total_uses
FROM recent_sessions JOIN tool_usages USING (session_id)
WHERE is_skillless GROUP BY project, tool_name QUALIFY rank_no <= 50
