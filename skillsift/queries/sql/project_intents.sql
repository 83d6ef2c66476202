-- uses: candidate_sessions, eligible_intents
SELECT c.project_name,
       row_number() OVER (
           PARTITION BY c.project_name ORDER BY started_at DESC, session_id, turn_index
       ) AS rank_no,
       session_id, turn_index, intent_text, turn_count
FROM candidate_sessions c JOIN eligible_intents USING (session_id) QUALIFY rank_no <= 30
