"""Runnable jobs: each takes ``(spark, tables_dir, **params)``, reads the platform's tables
under ``tables_dir`` and returns its result as a DataFrame.

Jobs that publish tables (the mart, the next registry state, dead letters, run
results) write them under the session's shared folder (``spark.checkpoint.dir``) and
return the written table.

Where a job's result can be stated in SQL, the module holds that statement as a
``*_SQL`` constant (DuckDB dialect, over views named like the tables); the tests run
both and compare.
"""
