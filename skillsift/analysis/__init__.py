"""Analytical queries over the four session tables."""
