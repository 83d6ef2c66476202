-- uses: proposals, skill_names, recent_skill_uses
WITH counted AS (
    SELECT reply_id, proposal_no, proposal_type, target_skill,
           (SELECT count(DISTINCT session_id)
            FROM skill_names target
            JOIN skill_names synonym USING (file_path)
            JOIN recent_skill_uses u ON u.skill_name = synonym.skill_name
            WHERE target.skill_name = target_skill) AS recent_sessions
    FROM proposals WHERE problem IS NULL AND proposal_type <> 'new_skill'
)
SELECT *, CASE WHEN coalesce(target_skill, '') = '' THEN 'no_target'
               WHEN target_skill = 'skill-manager' THEN 'management_skill'
               WHEN target_skill NOT IN (SELECT skill_name FROM skill_names) THEN 'unknown_skill'
               WHEN proposal_type = 'deprecate' AND recent_sessions > 0 THEN 'still_used'
               WHEN proposal_type <> 'deprecate' AND recent_sessions = 0 THEN 'no_recent_use'
               ELSE 'supported' END AS verdict
FROM counted
