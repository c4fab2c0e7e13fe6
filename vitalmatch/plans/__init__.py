"""Runnable jobs. Each takes a Spark session and the source tables and returns a DataFrame.

Jobs that persist output take its path as an additional argument. If it is omitted, they write to a
new directory under ``spark.checkpoint.dir``.
"""
