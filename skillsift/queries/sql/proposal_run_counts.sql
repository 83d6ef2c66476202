-- uses: parse_model_replies, proposals, apply_proposals
SELECT reply_id, r.repo,
       CASE WHEN reply_form = 'error' THEN 'error' WHEN proposal_count = 0 THEN 'nothing_proposed'
            ELSE 'applied' END AS outcome,
       count(*) FILTER (status = 'created') AS created,
       count(*) FILTER (status = 'skipped') AS skipped,
       count(problem) AS rejected, count(*) FILTER (route = 'pr') AS routed_to_pr
FROM parse_model_replies r
LEFT JOIN proposals USING (reply_id)
LEFT JOIN apply_proposals USING (reply_id, proposal_no)
GROUP BY ALL
