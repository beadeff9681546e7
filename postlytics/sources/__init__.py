"""Readers and writers: Parquet tables, word lists, delimited files, SQL tables, topics."""
