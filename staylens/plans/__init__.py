"""Runnable batch jobs. Each takes a SparkSession and a data directory and returns its result.

Jobs that save tables, models or reports also take ``work_dir``. Pass the same path on every run to
keep and reuse those artifacts; it defaults to a new directory under ``spark.checkpoint.dir``.

Where possible, a sibling ``<module>_sql`` module defines equivalent reference queries in DuckDB
SQL. The tests compare each job's output against those queries.
"""
