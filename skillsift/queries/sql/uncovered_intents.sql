-- uses: eligible_intents, skill_words, skill_catalog
WITH distinctive AS (
    SELECT file_path, word FROM skill_words WHERE full_name <> 'skill-manager'
    QUALIFY 10 * count(*) OVER (PARTITION BY word)
        <= (SELECT count(*) FROM skill_catalog WHERE full_name <> 'skill-manager')
), shared AS (
    SELECT session_id, turn_index, file_path, count(*) AS shared_words
    FROM (SELECT *, unnest(words) AS word FROM eligible_intents) JOIN distinctive USING (word)
    GROUP BY ALL
)
SELECT session_id, turn_index, project, intent_text, coalesce(max(shared_words), 0) AS best_overlap
FROM eligible_intents LEFT JOIN shared USING (session_id, turn_index)
GROUP BY ALL HAVING best_overlap < 2
