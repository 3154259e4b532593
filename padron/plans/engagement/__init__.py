"""Engagement metrics and trends over time."""
