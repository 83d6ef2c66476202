-- uses: catalog_names, recent_skill_uses
SELECT row_number() OVER (ORDER BY skill_name) AS rank_no, skill_name
FROM catalog_names ANTI JOIN recent_skill_uses USING (skill_name)
