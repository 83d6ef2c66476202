-- uses: apply_proposals, proposals, skill_front_matter, catalog_names
WITH drafts AS (
    SELECT p.*, coalesce(f.status = 'ok', false) AS is_ok,
           CASE WHEN NOT is_ok THEN NULL
                WHEN proposal_type = 'improvement'
                    THEN if(target_skill <> 'skill-manager', n.file_path, NULL)
                WHEN NOT regexp_full_match(declared_name || coalesce(namespace, ''), '[\pL\pN_-]+')
                    THEN NULL
                WHEN coalesce(namespace, '') IN ('', 'global')
                    THEN 'global/' || declared_name || '/SKILL.md'
                ELSE 'namespaces/' || namespace || '/' || declared_name || '/SKILL.md' END AS path
    FROM proposals p JOIN apply_proposals a USING (reply_id, proposal_no)
    LEFT JOIN skill_front_matter f
        ON origin = 'proposal' AND source_id = reply_id || ':' || proposal_no
    LEFT JOIN catalog_names n ON skill_name = target_skill
    WHERE route = 'pr'
), judged AS (
    SELECT drafts.*,
           CASE WHEN NOT is_ok THEN 'bad_draft' WHEN path IS NULL THEN 'bad_target'
                WHEN proposal_type = 'new_skill'
                    THEN if(content IS NULL AND row_number() OVER earlier = 1, 'merged', 'exists')
                WHEN suggested_content = coalesce(lag(
                    if(proposal_type = 'improvement', suggested_content, NULL) IGNORE NULLS
                ) OVER earlier, content) THEN 'unchanged'
                ELSE 'merged' END AS outcome
    FROM drafts LEFT JOIN skill_files ON file_path = path
    WINDOW earlier AS (PARTITION BY repo, path ORDER BY replied_at, reply_id, proposal_no)
)
SELECT reply_id, proposal_no, repo, outcome, path AS file_path,
       if(outcome = 'merged', row_number() OVER alike, NULL) AS version_no,
       outcome = 'merged' AND lead(reply_id) OVER alike IS NULL AS is_current
FROM judged
WINDOW alike AS (PARTITION BY repo, path, outcome ORDER BY replied_at, reply_id, proposal_no)
