"""Readers and writers: Parquet tables, files, JDBC, streams and a custom line source."""
