"""Readers and writers: Parquet tables, CSV files, configured batch inputs and outputs."""
