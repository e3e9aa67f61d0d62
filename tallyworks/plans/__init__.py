"""Spark jobs, with one package per business domain.

In each package, ``queries`` provides functions that take ``(spark, folder)`` and query a directory of
Parquet tables, and ``sql`` holds the equivalent DuckDB queries that the tests use as a reference.
"""
