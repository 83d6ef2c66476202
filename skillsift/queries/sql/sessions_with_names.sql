-- All sessions with their project's folder name, and whether they used no skill.
SELECT *, string_split(project, '/')[-1] AS project_name,
       session_id NOT IN (SELECT session_id FROM skill_usages) AS is_skillless
FROM agent_sessions
