"""Readers and writers for CSV files, Parquet files, stored tables and SQL databases."""
