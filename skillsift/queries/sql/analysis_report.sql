-- uses: session_summary, new_skill_candidates, improvement_candidates, skill_usage_stats
-- uses: unused_skills, tool_trends, skill_catalog, recent_session_sample
SELECT 'analysis_period' AS section, 1::BIGINT AS item_no, '2025-06-01 ~ 2025-07-01' AS item_name,
       NULL::BIGINT AS amount
UNION ALL SELECT 'total_sessions', 1, NULL, total_sessions FROM session_summary
UNION ALL SELECT 'unique_projects', 1, NULL, unique_projects FROM session_summary
UNION ALL SELECT 'unique_machines', 1, NULL, unique_machines FROM session_summary
UNION ALL
SELECT 'new_skill_candidates', row_number() OVER (ORDER BY rank_no), project, session_count
FROM new_skill_candidates
UNION ALL
SELECT 'improvement_candidates', rank_no, skill_name, usage_count FROM improvement_candidates
UNION ALL SELECT 'usage_stats', rank_no, skill_name, total_invocations FROM skill_usage_stats
UNION ALL SELECT 'unused_skills', rank_no, skill_name, NULL FROM unused_skills
UNION ALL SELECT 'tool_trends', rank_no, tool_name, total_uses FROM tool_trends
UNION ALL SELECT 'recent_intents_sample', rank_no, session_id, turn_count FROM recent_session_sample
UNION ALL
SELECT coalesce('namespaces.' || namespace, 'global'),
       row_number() OVER (PARTITION BY namespace ORDER BY name, file_path), name, length(content)
FROM skill_catalog
