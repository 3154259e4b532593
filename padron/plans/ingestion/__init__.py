"""Ingestion jobs that turn CSV exports and raw tables into clean, validated tables."""
