"""Readers and writers for files, databases, the catalog and published tables."""
