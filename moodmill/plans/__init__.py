"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a write job use a new directory under the session's shared scratch directory and
return the job's output. Where a result can be expressed in SQL, the sibling `_sql` module provides
a DuckDB reference query, and the tests compare the two.
"""
