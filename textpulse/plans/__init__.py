"""Batch jobs.

Most come in two forms: a reusable function over DataFrames and paths, and a named entry point that takes
``(spark, data_dir)``, runs it with default settings on a directory of tables and returns the result.
The ``.sql`` file of the same name defines the job's expected output in plain SQL.
"""
