"""Models trained on session data: topics, work styles, recommendations and session length."""
