-- uses: project_candidates, project_intents, project_top_tools
SELECT
    rank_no, project_name AS project, session_count,
    ARRAY(SELECT struct_pack(text := intent_text, turn_count) FROM project_intents i
          WHERE i.project_name = c.project_name ORDER BY i.rank_no) AS intents,
    ARRAY(SELECT struct_pack(tool_name, total_uses) FROM project_top_tools t
          WHERE t.project_name = c.project_name ORDER BY t.rank_no) AS top_tools
FROM project_candidates c SEMI JOIN project_intents USING (project_name)
