"""Batch jobs: each is a function of ``(spark, table_dir, ...)`` returning a DataFrame."""
