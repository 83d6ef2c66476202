-- One row per recent session and skill used in it.
-- uses: recent_sessions
SELECT * FROM recent_sessions JOIN skill_usages USING (session_id)
