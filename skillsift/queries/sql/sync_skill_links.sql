-- uses: installed_links, skill_catalog
WITH machines AS (
    SELECT machine FROM project_checkouts UNION SELECT machine FROM installed_skills
), wanted AS (
    SELECT machine, project, full_name AS skill_name, min(file_path)[:-10] AS wanted_folder
    FROM (
        SELECT machine, project, full_name, file_path
        FROM project_checkouts JOIN skill_catalog ON list_contains(namespaces, namespace)
        UNION ALL
        SELECT machine, NULL, full_name, file_path
        FROM machines JOIN skill_catalog ON file_path = 'global/' || name || '/SKILL.md'
    )
    GROUP BY ALL
)
SELECT coalesce(w.machine, i.machine) AS machine, coalesce(w.project, i.project) AS project,
       coalesce(w.skill_name, i.skill_name) AS skill_name,
       CASE WHEN w.machine IS NULL THEN 'remove' WHEN i.machine IS NULL THEN 'create'
            WHEN folder = wanted_folder THEN 'keep' WHEN folder IS NOT NULL THEN 'relink'
            ELSE 'conflict' END AS action,
       wanted_folder
FROM wanted w FULL JOIN installed_links i
  ON i.machine = w.machine AND i.project IS NOT DISTINCT FROM w.project
      AND i.skill_name = w.skill_name
WHERE wanted_folder IS NOT NULL OR folder IS NOT NULL
