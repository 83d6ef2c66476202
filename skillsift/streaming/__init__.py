"""Structured Streaming jobs with restartable, exactly-once output."""
