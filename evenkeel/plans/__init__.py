"""Batch jobs.

A job is a function that takes ``(spark, data_dir)``, reads the study tables in ``data_dir`` and returns a DataFrame.
Options are passed as keyword arguments. Jobs that write tables accept ``out_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds DuckDB reference queries for the corresponding jobs, and the tests compare their results.
"""
