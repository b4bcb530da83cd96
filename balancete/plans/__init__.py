"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that also write files
take an ``output_dir``. Most jobs are accompanied by their underlying transformation, which takes and
returns DataFrames, and a ``.sql`` file with the equivalent DuckDB query.
"""
