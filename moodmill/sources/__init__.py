"""Readers and writers for tables, CSV directories, landed files, API responses and stored state."""
