-- uses: installed_links, skill_catalog
SELECT machine, project, coalesce(skill_name, full_name) AS skill_name, file_path, scope,
       CASE WHEN machine IS NULL THEN 'not_installed' WHEN file_path IS NOT NULL THEN 'registered'
            WHEN folder IS NOT NULL THEN 'dangling' ELSE 'unregistered' END AS status
FROM installed_links FULL JOIN skill_catalog ON file_path = folder || '/SKILL.md'
