"""Input table schemas and the primary keys of the four session tables."""

INPUT_SCHEMAS = {
    "log_files": "machine string, file_name string, received_at timestamp",
    "log_lines": "machine string, file_name string, line_no bigint, raw_line binary",
    "agent_sessions": (
        "session_id string, machine string, project string, entrypoint string, git_branch string, "
        "title string, started_at timestamp, ended_at timestamp, turn_count bigint, "
        "source_file string, imported_at timestamp"
    ),
    "skill_usages": "session_id string, skill_name string, invocation_count bigint",
    "tool_usages": "session_id string, tool_name string, use_count bigint",
    "user_intents": "session_id string, turn_index bigint, intent_text string, sent_at timestamp",
    "skill_files": "file_path string, content string, modified_at timestamp",
    "project_checkouts": "machine string, project string, namespaces array<string>",
    "installed_skills": "machine string, project string, skill_name string, link_target string",
    "model_replies": (
        "reply_id bigint, repo_url string, auto_mode string, replied_at timestamp, "
        "reply_text string"
    ),
    "tracker_items": (
        "item_id bigint, repo string, kind string, item_state string, title string, "
        "label_names array<string>, created_at timestamp, closed_at timestamp, close_reason string"
    ),
}

SESSION_TABLE_KEYS = {
    "agent_sessions": ["session_id"],
    "skill_usages": ["session_id", "skill_name"],
    "tool_usages": ["session_id", "tool_name"],
    "user_intents": ["session_id", "turn_index"],
}
SESSION_TABLES = tuple(SESSION_TABLE_KEYS)
CHILD_TABLES = SESSION_TABLES[1:]

FILE_KEY = ["machine", "file_name"]
