WITH located AS (
    SELECT
        file_path, content, string_split(file_path, '/') AS steps,
        if(steps[1] = 'namespaces', steps[2], NULL) AS namespace,
        CASE WHEN steps[1] = 'global' AND len(steps) = 2 AND steps[2] LIKE '%.md' THEN steps[2][:-4]
             WHEN steps[-1] <> 'SKILL.md' THEN NULL
             WHEN steps[1] IN ('global', 'namespaces') AND len(steps) = 3 THEN steps[2]
             WHEN steps[1] = 'namespaces' THEN array_to_string(steps[3:-2], '.') END AS name
    FROM skill_files
)
SELECT file_path, if(namespace IS NULL, 'global', 'namespace') AS scope, namespace, name,
       if(namespace IS NULL OR name = namespace, name, namespace || '.' || name) AS full_name,
       replace(replace(content, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS content
FROM located WHERE name <> ''
