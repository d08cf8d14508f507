"""Batch jobs and reports.

Each takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write files
also take an output directory, which defaults to a temporary directory that lasts until the process
exits. The `*_sql` modules provide equivalent DuckDB SQL queries for the tests.
"""
