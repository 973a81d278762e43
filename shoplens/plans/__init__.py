"""Predefined queries over a directory of feed tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries backed by a streaming job replay the tables through that job and return its final result. Any output is written
to a new directory under ``spark.checkpoint.dir``. Each module has a matching ``_sql`` module with equivalent DuckDB
reference queries, which the tests use to verify the results.
"""
