-- Every element of a reply's proposals, with its string fields and its problem.
-- uses: reply_documents
SELECT
    reply_id, proposal_no, repo, auto_mode, replied_at,
    if(json_type(p, '$.type') = 'VARCHAR', p ->> '$.type', NULL) AS proposal_type,
    if(json_type(p, '$.priority') = 'VARCHAR', p ->> '$.priority', NULL) AS priority,
    if(json_type(p, '$.title') = 'VARCHAR', p ->> '$.title', NULL) AS title,
    if(json_type(p, '$.description') = 'VARCHAR', p ->> '$.description', NULL) AS description,
    if(json_type(p, '$.target_skill') = 'VARCHAR', p ->> '$.target_skill', NULL) AS target_skill,
    if(json_type(p, '$.namespace') = 'VARCHAR', p ->> '$.namespace', NULL) AS namespace,
    if(json_type(p, '$.evidence') = 'VARCHAR', p ->> '$.evidence', NULL) AS evidence,
    if(json_type(p, '$.suggested_content') = 'VARCHAR', p ->> '$.suggested_content', NULL)
        AS suggested_content,
    CASE WHEN json_type(p) <> 'OBJECT' THEN 'not_object'
         WHEN title IS NULL THEN 'bad_title'
         WHEN coalesce(proposal_type, '')
             NOT IN ('new_skill', 'improvement', 'split', 'merge', 'deprecate') THEN 'bad_type'
         WHEN coalesce(priority, '') NOT IN ('high', 'medium', 'low') THEN 'bad_priority'
    END AS problem
FROM (
    SELECT *, unnest(elements) AS p, generate_subscripts(elements, 1) AS proposal_no
    FROM (SELECT *, json_extract(document, '$.proposals[*]') AS elements FROM reply_documents)
)
