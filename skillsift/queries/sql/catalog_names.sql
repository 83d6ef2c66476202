-- uses: skill_names
SELECT skill_name, count(*) AS skill_count, bool_or(skill_name = full_name) AS is_full_name,
       coalesce(min(file_path) FILTER (skill_name = full_name), min(file_path)) AS file_path
FROM skill_names GROUP BY skill_name
