"""Readers and writers: Parquet, delimited text, label files, path tables and JDBC."""
