"""Readers and writers: explicit schemas, persisted tables, CSV interchange files and JSON Lines part files."""
