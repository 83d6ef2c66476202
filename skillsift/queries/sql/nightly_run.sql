-- uses: usable_files, sessions_with_names, worded_intents, extract_skill_usages
-- uses: extract_user_intents, catalog_names, apply_proposals
WITH runs (run_no, as_of) AS (
    VALUES (1::BIGINT, TIMESTAMPTZ '2025-07-08 03:00:00+00'), (2, '2025-07-08 03:00:00+00'),
           (3, '2025-07-15 03:00:00+00')
), added AS (
    SELECT f.*, run_no AS added_by, string_split(project, '/')[-1] AS project_name,
           skill_calls = 0 AS is_skillless
    FROM usable_files f JOIN runs ON received_at < as_of ANTI JOIN agent_sessions USING (session_id)
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY run_no, machine, file_name) = 1
), analysed AS (
    SELECT run_no, as_of, count(*) AS new_sessions
    FROM runs JOIN added ON added_by = run_no GROUP BY ALL
), in_view AS (
    SELECT run_no, s.* FROM analysed JOIN (
        SELECT *, 0 AS added_by,
               session_id IN (SELECT session_id FROM worded_intents WHERE is_eligible)
                   AS has_intent,
               ARRAY(SELECT skill_name FROM skill_usages u WHERE u.session_id = s.session_id)
                   AS skills
        FROM sessions_with_names s
        UNION ALL BY NAME
        SELECT *, EXISTS (
                   FROM extract_user_intents i
                   WHERE i.machine = a.machine AND i.file_name = a.file_name
                     AND turn_index <= 3 AND length(trim(intent_text, ' ')) > 10
               ) AS has_intent,
               ARRAY(SELECT skill_name FROM extract_skill_usages u
                     WHERE u.machine = a.machine AND u.file_name = a.file_name) AS skills
        FROM added a
    ) s ON added_by <= run_no AND started_at > as_of - INTERVAL 720 HOURS
), qualifying AS (
    FROM in_view WHERE is_skillless AND turn_count > 3 AND project IS NOT NULL
), candidates AS (
    SELECT run_no, project_name FROM qualifying GROUP BY run_no, project_name HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY run_no ORDER BY count(*) DESC, project_name) <= 20
), filed AS (
    SELECT reply_id, proposal_no, min(run_no) AS run_no
    FROM apply_proposals JOIN model_replies USING (reply_id) JOIN analysed ON replied_at < as_of
    WHERE status = 'created' GROUP BY ALL
), figures AS (
    SELECT
        run_no, new_sessions, count(session_id) AS total_sessions,
        count(DISTINCT project) AS unique_projects, count(DISTINCT machine) AS unique_machines,
        (SELECT count(DISTINCT c.project_name) FROM candidates c JOIN qualifying q USING (run_no)
         WHERE c.run_no = r.run_no AND q.has_intent
           AND translate(q.project, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               LIKE '%/' || translate(c.project_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                   'abcdefghijklmnopqrstuvwxyz')
        ) AS candidate_count,
        (SELECT count(*) FROM catalog_names
         WHERE skill_name NOT IN (SELECT unnest(v.skills) FROM in_view v WHERE v.run_no = r.run_no)
        ) AS unused_count,
        (SELECT count(*) FROM filed WHERE filed.run_no = r.run_no) AS issues_created
    FROM analysed r LEFT JOIN in_view USING (run_no) GROUP BY run_no, new_sessions
)
SELECT run_no, as_of, coalesce(new_sessions, 0) AS new_sessions,
       if(f.new_sessions IS NULL, 'skipped', 'analysed') AS status,
       f.* EXCLUDE (run_no, new_sessions)
FROM runs LEFT JOIN figures f USING (run_no)
