-- uses: proposals, existing_titles
SELECT reply_id, proposal_no, p.repo, '[Advisor] ' || p.title AS issue_title,
       concat_ws(',', 'advisor', proposal_type, priority) AS issue_labels,
       if(e.title IS NULL, 'created', 'skipped') AS status,
       CASE WHEN status = 'skipped' THEN NULL
            WHEN lower(auto_mode) = 'true' AND proposal_type IN ('new_skill', 'improvement')
                THEN 'pr'
            ELSE 'issue' END AS route
FROM proposals p LEFT JOIN existing_titles e
    ON e.repo = p.repo AND e.title = '[Advisor] ' || p.title
WHERE problem IS NULL
