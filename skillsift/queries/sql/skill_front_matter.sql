-- uses: skill_catalog, proposals
WITH texts AS (
    SELECT 'library' AS origin, file_path AS source_id, content FROM skill_catalog
    UNION ALL
    SELECT 'proposal', reply_id || ':' || proposal_no, suggested_content
    FROM proposals WHERE problem IS NULL AND suggested_content <> ''
), headers AS (
    SELECT origin, source_id, regexp_replace(content, '\r\n?', chr(10), 'g') || chr(10) AS text,
           regexp_extract(text, '(?s)^---(\n.*?)??\n---\n') AS header
    FROM texts
), fields AS (
    SELECT *, regexp_extract(header, '\nname:[ \t]*([^\n]*?)[ \t]*\n', 1) AS raw_name,
           regexp_extract(header, '\ndescription:[ \t]*([^\n]*?)[ \t]*\n', 1) AS raw_description
    FROM headers
)
SELECT origin, source_id,
       nullif(regexp_replace(raw_name, '^"(.*)"$', '\1'), '') AS declared_name,
       nullif(regexp_replace(raw_description, '^"(.*)"$', '\1'), '') AS description,
       CASE WHEN NOT text ^@ ('---' || chr(10)) THEN 'no_front_matter'
            WHEN header = '' THEN 'unclosed'
            WHEN declared_name IS NULL THEN 'no_name'
            WHEN description IS NULL THEN 'no_description' ELSE 'ok' END AS status
FROM fields
