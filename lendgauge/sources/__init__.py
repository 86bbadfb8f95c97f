"""Readers and writers for Parquet, CSV, JDBC, report directories and incremental tables."""
