"""Data sources and sinks: input tables, CSV files, partitioned tables and SQL databases."""
