"""Batch jobs.

Every job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write
their result accept an ``output`` path, which defaults to the application's shared scratch
directory. Each ``*_sql`` module holds the DuckDB reference queries that the tests use to verify
the corresponding job module.
"""
