"""Sinks for day-partitioned Parquet, catalog tables, databases and tables with atomic commits."""
