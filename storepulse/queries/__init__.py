"""Predefined queries. Each takes a SparkSession and a directory of raw tables and returns a DataFrame.

Queries only wire inputs to plans and jobs. A query that runs a job uses a scratch warehouse and
returns the job's stored output. The ``sql`` directory holds equivalent DuckDB queries for testing.
"""
