-- All requests with their sorted distinct words, and whether they are early and substantial.
SELECT *, list_sort(list_distinct(regexp_extract_all(lower(intent_text), '[\pL\pN]+'))) AS words,
       array_to_string(words, ' ') AS signature,
       turn_index <= 3 AND length(trim(intent_text, ' ')) > 10 AS is_eligible
FROM user_intents WHERE intent_text IS NOT NULL
