"""The skill library and its installation across machines."""
