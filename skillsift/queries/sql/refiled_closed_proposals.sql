-- uses: apply_proposals
SELECT reply_id, proposal_no, p.repo, issue_title, item_id, close_reason, closed_at
FROM apply_proposals p JOIN tracker_items t ON t.repo = p.repo AND t.title = p.issue_title
WHERE status = 'created' AND item_state = 'closed'
QUALIFY row_number() OVER (
    PARTITION BY reply_id, proposal_no ORDER BY closed_at DESC NULLS LAST, item_id DESC
) = 1
