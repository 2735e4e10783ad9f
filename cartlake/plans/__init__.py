"""Jobs and reports that connect sources to operators.

Functions that take ``(spark, data_dir)`` read from a directory with one ``<table>.parquet`` per input table.
Those that write output accept an optional ``target``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module provides equivalent DuckDB queries, which the
tests use as a reference implementation.
"""
