-- uses: candidate_sessions
SELECT project_name,
       row_number() OVER (PARTITION BY project_name ORDER BY sum(use_count) DESC, tool_name)
           AS rank_no,
       tool_name, sum(use_count)::BIGINT AS total_uses
FROM candidate_sessions JOIN tool_usages USING (session_id)
GROUP BY project_name, tool_name QUALIFY rank_no <= 10
