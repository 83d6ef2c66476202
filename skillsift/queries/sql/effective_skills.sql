-- uses: skill_catalog
SELECT machine, project, full_name AS skill_name, scope, namespace, file_path
FROM project_checkouts JOIN skill_catalog
    ON scope = 'global' OR list_contains(namespaces, namespace)
QUALIFY row_number() OVER (PARTITION BY machine, project, full_name ORDER BY file_path) = 1
