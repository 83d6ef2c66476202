-- uses: improvement_candidates, catalog_names, skill_catalog
SELECT skill_name, avg_turns, usage_count,
       percent_rank() OVER (ORDER BY avg_turns) AS turn_percentile,
       file_path, length(content) AS content_chars,
       CASE WHEN usage_count >= 3 THEN 'high' WHEN usage_count = 2 THEN 'medium' ELSE 'low' END
           AS priority
FROM improvement_candidates
LEFT JOIN catalog_names USING (skill_name)
LEFT JOIN skill_catalog USING (file_path)
WHERE skill_name <> 'skill-manager'
