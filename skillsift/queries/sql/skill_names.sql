-- One row per skill and name that it answers to.
-- uses: skill_catalog
SELECT file_path, full_name, full_name AS skill_name FROM skill_catalog
UNION SELECT file_path, full_name, name FROM skill_catalog
