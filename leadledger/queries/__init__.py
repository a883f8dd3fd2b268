"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries that write a table accept an optional ``target`` directory, which defaults to a new one in the
session's shared scratch directory. ``sql/`` has plain SQL equivalents of most queries, used to verify their results.
"""
