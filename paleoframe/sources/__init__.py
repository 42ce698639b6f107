"""Readers and writers: Parquet tables, CSV, JDBC, and versioned table publishing."""
