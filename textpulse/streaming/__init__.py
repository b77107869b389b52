"""Structured Streaming jobs.

Each ``start_`` function takes a streaming DataFrame and returns the running query. Without an ``interval``, the
query stops once all available data is processed. On restart, it resumes from its checkpoint without losing or
duplicating rows. The named jobs that take ``(spark, data_dir)`` replay an archived table through the same code
and return the output table.
"""
