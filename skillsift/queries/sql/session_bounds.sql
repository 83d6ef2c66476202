-- uses: entries
SELECT machine, file_name, count(*) AS entry_count,
       count(*) FILTER (entry_type = 'user') AS turn_count,
       min(nullif(timestamp_text, '')) AS started_raw, max(nullif(timestamp_text, '')) AS ended_raw,
       min(instant) AS started_at, max(instant) AS ended_at
FROM entries GROUP BY ALL
