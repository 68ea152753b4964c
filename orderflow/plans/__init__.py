"""Composed jobs over the shop's tables.

Every public job here takes ``(spark, data_dir)``, where ``data_dir`` holds the shop's
Parquet tables, reads the whole tables and returns a DataFrame.
"""
