-- uses: recent_skill_uses, skill_catalog
WITH declared AS (
    SELECT DISTINCT machine, project, unnest(namespaces) AS namespace, true AS is_declared
    FROM project_checkouts
), used AS (
    SELECT DISTINCT machine, project, namespace, true AS is_used
    FROM recent_skill_uses
    JOIN project_checkouts USING (machine, project)
    JOIN skill_catalog ON skill_name = full_name
), sizes AS (
    SELECT namespace, count(*) AS skills FROM skill_catalog GROUP BY ALL
)
SELECT namespace, coalesce(max(skills), 0) AS skill_count,
       count(*) FILTER (is_declared AND is_used) AS declared_and_used,
       count(*) FILTER (is_declared AND is_used IS NULL) AS declared_only,
       count(*) FILTER (is_used AND is_declared IS NULL) AS used_only
FROM (FROM declared FULL JOIN used USING (machine, project, namespace))
FULL JOIN sizes USING (namespace)
WHERE namespace IS NOT NULL GROUP BY ALL
