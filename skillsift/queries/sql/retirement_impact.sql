-- uses: deprecate_candidates, registration_status
SELECT file_path, full_name, verdict, count(machine) AS link_count,
       count(DISTINCT machine) AS machine_count
FROM deprecate_candidates LEFT JOIN registration_status USING (file_path) GROUP BY ALL
