"""Deduplication, record linkage and the master table."""
