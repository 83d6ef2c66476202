"""Reference implementations in DuckDB SQL for the corpus queries with exactly defined results."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (SELECT doc_id, translate(text, {_TO_LOWER}) AS text FROM documents),
split AS (SELECT doc_id, {_WORDS} AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id,
    min(reached) = doc_id AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, unnest(
        [array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]
    ) AS passage
    FROM split
),
judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM placed
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

QUALITY_MEASURES = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS passage
    FROM split
),
repeated AS (SELECT * FROM passages QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

_NORMALISED_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), {_TO_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAPS = f"""
WITH split AS (SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALISED_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS size, unnest(
        [array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]
    ) AS phrase
    FROM items WHERE len(words) > 0
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS phrase
    FROM split, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM phrases JOIN windows USING (phrase)
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (doc_id)
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
        unnest(regexp_split_to_array(translate(text, {_TO_LOWER}), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+'
    ) AS words
    FROM documents
),
occurrences AS (
    SELECT lang, size, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS phrase
    FROM pieces, (VALUES (1), (2), (3)) AS sizes(size)
),
counts AS (SELECT lang, size, phrase, count(*) AS a FROM occurrences GROUP BY ALL),
totals AS (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang),
cuts AS (
    SELECT lang, phrase, a, k, array_to_string(words[:k], ' ') AS first_part,
        array_to_string(words[k + 1:], ' ') AS rest
    FROM (
        SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
        FROM counts WHERE a >= 10
    )
),
scored AS (
    SELECT c.lang, c.phrase, c.a, x.a AS l, y.a AS r,
        (1000000::HUGEINT * c.a * c.a // (x.a::HUGEINT * y.a))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.phrase = first_part
    JOIN counts y ON y.lang = c.lang AND y.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
),
hosts AS (SELECT lang, unnest([first_part, rest]) AS phrase, a FROM cuts)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored s JOIN totals USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM hosts h WHERE h.lang = s.lang AND h.phrase = s.phrase AND 100 * h.a >= 50 * s.a
)
QUALIFY rank <= 2000
"""
