"""Predefined queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables as `<table>.parquet`. Queries that wrap a job run it in a new
directory under `spark.checkpoint.dir` and return its output.
"""
