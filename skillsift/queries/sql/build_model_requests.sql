-- uses: data_sufficiency, session_summary, project_briefs, eligible_intents
-- uses: improvement_ranked, recent_skill_uses
WITH subjects AS (
    SELECT 'overview' AS request_kind, '' AS subject, total_sessions AS session_count,
           NULL::BIGINT AS definition_chars
    FROM session_summary
    UNION ALL SELECT 'project', project_name, session_count, NULL FROM project_briefs
    UNION ALL SELECT 'skill', skill_name, usage_count, content_chars
    FROM improvement_ranked WHERE file_path IS NOT NULL
), typed AS (
    SELECT 'project' AS request_kind, project_name AS subject, started_at, session_id, turn_index,
           intent_text
    FROM eligible_intents
    UNION ALL SELECT 'skill', skill_name, started_at, session_id, turn_index, intent_text
    FROM recent_skill_uses JOIN user_intents USING (session_id) WHERE intent_text IS NOT NULL
), numbered AS (
    SELECT request_kind, subject, intent_text, row_number() OVER (
        PARTITION BY request_kind, subject ORDER BY started_at DESC, session_id, turn_index
    ) AS place
    FROM typed
)
SELECT request_kind, subject, coalesce((place + 29) // 30, 1) AS part_no, session_count,
       coalesce(list(intent_text ORDER BY place) FILTER (place > 0), []) AS intents, definition_chars
FROM subjects LEFT JOIN numbered USING (request_kind, subject)
WHERE (SELECT sufficient FROM data_sufficiency WHERE scope = 'all') GROUP BY ALL
