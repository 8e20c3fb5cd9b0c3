"""Batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
Loads and exports require a folder that does not exist yet; resumable jobs are rerun with the same folder.
Each ``_sql`` module holds DuckDB SQL reference implementations that its sibling module's jobs are tested against.
"""
