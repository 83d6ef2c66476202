-- uses: recent_sessions
SELECT
    row_number() OVER (ORDER BY started_at DESC, session_id) AS rank_no,
    session_id, project, turn_count, title,
    (SELECT intent_text FROM user_intents i WHERE i.session_id = s.session_id AND turn_index = 1)
        AS intent,
    ARRAY(SELECT skill_name FROM skill_usages u WHERE u.session_id = s.session_id ORDER BY 1)
        AS skills_used,
    ARRAY(SELECT struct_pack(tool_name, use_count) FROM tool_usages u
          WHERE u.session_id = s.session_id ORDER BY 1) AS tools_used
FROM recent_sessions s QUALIFY rank_no <= 50
