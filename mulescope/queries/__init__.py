"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output to the session's shared scratch directory. The ``*_sql`` modules contain equivalent DuckDB
SQL, which the tests use as a reference.
"""
