"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also
accept ``out_dir``; by default they write to a scratch directory that is removed when the
application exits. Where a query can be expressed in SQL, the sibling ``_sql`` module holds the
reference SQL (in DuckDB's dialect), and the tests compare the two results.
"""
