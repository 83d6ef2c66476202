-- uses: qualifying_sessions
SELECT row_number() OVER (ORDER BY count(*) DESC, project_name) AS rank_no,
       project_name, count(*) AS session_count
FROM qualifying_sessions WHERE project IS NOT NULL
GROUP BY project_name HAVING count(*) >= 2 QUALIFY rank_no <= 20
