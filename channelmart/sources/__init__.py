"""Readers and writers: named Parquet tables, the JSON message lake, JDBC databases."""
