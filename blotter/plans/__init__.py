"""Predefined jobs over a directory of Parquet tables: ``job(spark, data_dir)`` returns a DataFrame.

A job binds tables and default parameters to the library's analyses, models, maintenance jobs and
streams. Any data it persists is written to a new directory on shared storage.

Where a result can be specified exactly, the ``<JOB>_SQL`` constant next to the job holds a DuckDB
reference query, written for clarity rather than scale. The tests compare the job's output with
the result of that query.
"""
