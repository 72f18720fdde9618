"""Ready-to-run jobs over an archive of Parquet tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Jobs write any output to the session's shared scratch folder and never modify the archive. Each module has
a companion ``*_sql`` module with independent DuckDB reference queries that the tests compare results against.
"""
