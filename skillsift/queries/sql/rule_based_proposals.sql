-- uses: data_sufficiency, intent_groups, uncovered_intents, improvement_ranked
-- uses: split_candidates, merge_candidates, deprecate_candidates
SELECT *,
       CASE WHEN evidence_count >= 3 THEN 'high' WHEN evidence_count = 2 THEN 'medium'
            ELSE 'low' END AS priority
FROM (
    SELECT 'new_skill' AS proposal_type, group_id AS subject, group_sessions AS evidence_count
    FROM intent_groups LEFT JOIN uncovered_intents USING (session_id, turn_index)
    GROUP BY group_id, group_sessions HAVING 2 * count(best_overlap) > count(*)
    UNION ALL
    SELECT 'improvement', skill_name, usage_count FROM improvement_ranked
    WHERE file_path IS NOT NULL AND turn_percentile >= 0.8
    UNION ALL SELECT 'split', skill_name, purpose_count FROM split_candidates WHERE is_candidate
    UNION ALL
    SELECT 'merge', skill_a || ' + ' || skill_b, together
           FROM merge_candidates WHERE always_together
    UNION ALL SELECT 'deprecate', file_path, 0 FROM deprecate_candidates
)
WHERE (SELECT sufficient FROM data_sufficiency WHERE scope = 'all')
