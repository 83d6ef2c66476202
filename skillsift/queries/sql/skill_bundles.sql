WITH RECURSIVE uses AS (
    FROM skill_usages WHERE skill_name <> 'skill-manager'
), subsets AS (
    SELECT session_id, [skill_name] AS skills FROM uses
    UNION ALL
    SELECT session_id, list_append(skills, skill_name)
    FROM subsets JOIN uses USING (session_id) WHERE skill_name > skills[-1]
), bundles AS (
    SELECT skills, len(skills) AS bundle_size, count(*) AS session_count
    FROM subsets WHERE len(skills) >= 2 GROUP BY skills HAVING count(*) >= 2
)
SELECT *, NOT EXISTS (
    FROM bundles larger
    WHERE larger.session_count = b.session_count AND larger.bundle_size > b.bundle_size
      AND list_has_all(larger.skills, b.skills)
) AS is_closed
FROM bundles b
