"""Readers and writers: delivered CSV files, the delivered-file listing, Parquet and JDBC tables."""
