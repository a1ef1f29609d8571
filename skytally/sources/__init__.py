"""Data sources and sinks: Parquet tables, CSV files, SQL views and job output."""
