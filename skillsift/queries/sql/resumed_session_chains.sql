-- uses: entries, session_metadata
WITH RECURSIVE mentions AS (
    SELECT DISTINCT machine, file_name, session_id FROM entries WHERE session_id <> ''
), links AS (
    SELECT DISTINCT a.session_id, b.session_id AS other
    FROM mentions a JOIN mentions b USING (machine, file_name)
    WHERE a.session_id <> b.session_id
), reachable AS (
    SELECT * FROM links
    UNION SELECT r.session_id, l.other FROM reachable r JOIN links l ON l.session_id = r.other
)
SELECT session_id, min(other) AS chain_id, count(*) AS chain_size,
       (SELECT count(*) FROM mentions m WHERE m.session_id = r.session_id) AS file_count,
       session_id IN (SELECT session_id FROM session_metadata) AS opens_file
FROM reachable r GROUP BY session_id
