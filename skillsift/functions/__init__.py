"""Column expressions for text, JSON values and timestamps."""
