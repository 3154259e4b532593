"""Corpus jobs, each applying one operator to an entire table in a data directory."""
