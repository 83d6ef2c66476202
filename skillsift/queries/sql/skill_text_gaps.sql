-- uses: recent_sessions, opening_intents, catalog_names, skill_words
WITH opening_words AS (
    SELECT session_id, unnest(words) AS word
    FROM opening_intents SEMI JOIN recent_sessions USING (session_id)
), common AS (
    SELECT word FROM opening_words GROUP BY word
    HAVING count(*) > 0.05 * (SELECT count(*) FROM recent_sessions)
)
SELECT skill_name,
       row_number() OVER (PARTITION BY skill_name ORDER BY count(*) DESC, word) AS rank_no,
       word, count(*) AS session_count
FROM opening_words
JOIN skill_usages USING (session_id)
JOIN catalog_names USING (skill_name)
ANTI JOIN skill_words USING (file_path, word)
ANTI JOIN common USING (word)
WHERE skill_name <> 'skill-manager'
GROUP BY skill_name, word HAVING count(*) >= 2 QUALIFY rank_no <= 10
