"""Predefined queries: functions that take a SparkSession and a directory of input tables.

They run the operators and jobs with the dates in ``barlab.queries.common``. Queries that write output
use a new temporary directory and return the data read back from it; the CLI runs the same jobs with
user-specified locations and dates. Each ``*_sql`` module reimplements the matching module's queries
in plain DuckDB SQL as a reference for the tests.
"""
