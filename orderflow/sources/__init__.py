"""Readers and writers: the project's Parquet tables, raw CSV feed files and JDBC databases."""
