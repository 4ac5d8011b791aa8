"""End-to-end batch jobs and reports.

Each module holds DataFrame-level functions (raw DataFrames in, result out)
and, for each report, a ``*_job(spark, tables_dir)`` function that reads the
tables from a folder and returns the result DataFrame.
"""
