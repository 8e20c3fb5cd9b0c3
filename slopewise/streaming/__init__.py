"""Structured Streaming jobs. Each takes ``(spark, data_dir, output_dir)``, processes all available data, and stops.

Rerunning a job with the same ``output_dir`` resumes from where the previous run finished or failed.
"""
