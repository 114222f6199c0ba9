"""Predefined queries over a directory of the shop's tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write data
use a new workspace in shared storage. Where a query can be expressed in SQL, an accompanying
constant holds the equivalent DuckDB SQL as an independent reference for the tests.
"""
