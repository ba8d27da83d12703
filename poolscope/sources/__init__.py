"""Readers and writers: Parquet tables, delimited files, JDBC, published datasets."""
