"""Analyze coding-agent transcripts to identify reusable skills to write, improve or retire."""

__version__ = "0.1.0"
