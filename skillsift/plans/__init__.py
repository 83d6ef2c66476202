"""Batch jobs that compose the transformations and write their results."""
