-- The installed skills, with the library folder that each links to, if any.
SELECT *, CASE WHEN contains(link_target, '/skill-library/')
               THEN regexp_extract(link_target, '(?s)/skill-library/(.*)', 1) END AS folder
FROM installed_skills
