-- uses: recent_sessions
SELECT session_id, machine, project, project_name, started_at, turn_count
FROM recent_sessions WHERE is_skillless
