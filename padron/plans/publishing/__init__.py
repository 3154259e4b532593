"""Tables published for downstream systems: exports, warehouse, database and dashboard."""
