"""Batch jobs over the company tables.

Each job takes ``(spark, data_dir)`` and computes one result from the Parquet tables in that directory.
Each job module has a matching ``*_sql`` module with equivalent DuckDB queries, used by the tests.
"""
