"""Readers and writers for files, object stores, the position lake, catalog tables and databases."""
