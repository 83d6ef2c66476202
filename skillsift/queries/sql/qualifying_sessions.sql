-- The recent, longer sessions that used no skill.
-- uses: recent_sessions
SELECT * FROM recent_sessions WHERE is_skillless AND turn_count > 3
