"""Data sources and persistence: input tables, database files and shared storage."""
