"""Built-in queries over a directory of raw tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job give it new directories under ``spark.checkpoint.dir`` and read back its
output. Where a result can be expressed in SQL, a constant next to the function holds the equivalent
DuckDB query, which the tests use as an independent reference.
"""
