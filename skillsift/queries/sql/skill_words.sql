-- One row per skill and word of its text.
-- uses: skill_catalog
SELECT file_path, full_name,
       unnest(list_sort(list_distinct(regexp_extract_all(lower(content), '[\pL\pN]+')))) AS word
FROM skill_catalog
