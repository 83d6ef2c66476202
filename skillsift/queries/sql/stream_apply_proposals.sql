-- uses: apply_proposals
SELECT reply_id, proposal_no, repo, issue_title,
       CASE WHEN status = 'skipped' THEN 'already_open' WHEN first_reply = reply_id THEN 'created'
            ELSE 'filed_earlier' END AS status,
       if(status = 'skipped', NULL, first_reply) AS filed_by
FROM (
    SELECT *, first(reply_id) OVER (PARTITION BY repo, issue_title ORDER BY replied_at, reply_id)
        AS first_reply
    FROM apply_proposals JOIN model_replies USING (reply_id)
)
