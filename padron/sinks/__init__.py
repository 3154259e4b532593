"""Output sinks: Parquet and CSV tables, the catalog, and relational databases."""
