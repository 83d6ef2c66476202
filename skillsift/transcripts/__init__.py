"""Parse raw transcript lines into entries, sessions and session activity."""
