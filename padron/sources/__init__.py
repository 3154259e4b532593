"""Data sources: source definitions, stored tables and CSV landing folders."""
