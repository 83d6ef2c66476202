-- uses: entries
WITH members AS (
    SELECT machine, file_name, line_no, entry_type,
           unnest(json_keys(value)) AS key_name, unnest(json_type(value, '$.*')) AS kind
    FROM entries
    UNION ALL
    SELECT machine, file_name, line_no, entry_type,
           'message.' || unnest(json_keys(value, '$.message')),
           unnest(json_type(value, '$.message.*'))
    FROM entries
)
SELECT
    coalesce(entry_type, '') AS entry_type, key_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
         ELSE 'number' END AS json_type,
    count(DISTINCT (machine, file_name, line_no)) AS entry_count,
    count(DISTINCT (machine, file_name)) AS file_count
FROM members GROUP BY ALL
