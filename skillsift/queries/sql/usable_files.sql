-- The session that each importable file would become.
-- uses: file_defects, session_metadata, session_titles, session_bounds, tool_calls, numbered_turns
SELECT
    d.session_id, machine, project, entrypoint, git_branch, title, started_at, ended_at, turn_count,
    machine || '/' || file_name AS source_file, coalesce(skill_calls, 0) AS skill_calls,
    coalesce(all_calls, 0) AS tool_calls, coalesce(intents, 0) AS intent_count,
    file_name, received_at
FROM file_defects d
JOIN session_metadata USING (machine, file_name)
JOIN session_bounds USING (machine, file_name)
LEFT JOIN session_titles USING (machine, file_name)
LEFT JOIN (
    SELECT machine, file_name, count(*) AS all_calls, count(skill_name) AS skill_calls
    FROM tool_calls GROUP BY ALL
) USING (machine, file_name)
LEFT JOIN (
    SELECT machine, file_name, count(intent_text) AS intents FROM numbered_turns GROUP BY ALL
) USING (machine, file_name)
WHERE defect IS NULL
