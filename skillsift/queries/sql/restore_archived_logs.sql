WITH contents AS (
    SELECT machine, file_name,
           unhex(coalesce(string_agg(hex(raw_line) || '0A', '' ORDER BY line_no), '')) AS content
    FROM log_files LEFT JOIN log_lines USING (machine, file_name)
    WHERE received_at > TIMESTAMPTZ '2025-04-16 03:00:00+00'
    GROUP BY ALL
)
SELECT machine, file_name,
       if(regexp_matches('/' || machine || '/' || file_name || '/', '/\.{0,2}/|\x00'),
          'unsafe_name', 'restored') AS status,
       octet_length(content) AS byte_count, sha256(content) AS content_sha256
FROM contents
