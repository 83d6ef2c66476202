-- uses: proposals
SELECT reply_id, proposal_no, proposal_type, priority, title, target_skill, namespace, problem
FROM proposals
