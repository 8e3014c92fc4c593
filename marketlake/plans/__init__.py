"""Batch jobs and reports.

Each module provides DataFrame transformations and a `(spark, data_dir)` entry point that runs
the job on the input tables in that directory.
"""
