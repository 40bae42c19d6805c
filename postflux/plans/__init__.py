"""Named jobs over the stored tables of one data folder.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` (``<folder>/<table>.parquet``) and composes the
operators.  Where plain SQL can state a job's result, the SQL sits beside the
job as a constant named for what it computes; the tests run it on DuckDB over
the same tables and compare.
"""
