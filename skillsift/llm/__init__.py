"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with `doc_id` and `text` (`url` for the URL filter) and adds result columns.
Other input columns pass through, unless a result column of the same name overwrites them.
"""
