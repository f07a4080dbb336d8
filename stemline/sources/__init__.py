"""Readers and writers: Parquet tables, keyed tables, message logs and message topics."""
