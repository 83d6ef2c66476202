-- All ordered pairs of eligible signatures, equal ones too, with a similarity of at least 0.6.
-- uses: eligible_intents
WITH signature_words AS (
    SELECT DISTINCT signature, len(words) AS size, unnest(words) AS word FROM eligible_intents
)
SELECT a.signature AS signature_a, b.signature AS signature_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM signature_words a JOIN signature_words b USING (word)
GROUP BY a.signature, b.signature, a.size, b.size HAVING similarity >= 0.6
