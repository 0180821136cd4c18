"""Batch jobs, grouped by purpose.

A job is a function of `(spark, source)` that returns a DataFrame. `source` is a folder of Parquet
tables or a mapping of table names to DataFrames. Jobs that depend on the protocol take a `Study`.
"""
