"""Transformations that take and return DataFrames.

Most are lazy and only build a query plan. Those that iterate or reuse a result trigger Spark jobs
when called and store intermediate data under ``spark.checkpoint.dir``.
"""
