"""Generate, parse, validate and render proposals for the skill library."""
