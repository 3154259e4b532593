"""Data quality reports for the files and tables."""
