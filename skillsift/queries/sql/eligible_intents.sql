-- The early, substantial requests of qualifying sessions.
-- uses: qualifying_sessions, worded_intents
SELECT * FROM qualifying_sessions JOIN worded_intents USING (session_id) WHERE is_eligible
