"""Readers and writers for tables, directory trees, JSON documents and the table store."""
