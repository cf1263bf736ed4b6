"""Batch jobs, grouped by dataset.

Functions that take ``(spark, data_dir)`` read Parquet tables from that directory. Functions named
``run_*`` or ``load_*`` take their input and output paths. Each ``*_sql`` module provides equivalent
DuckDB queries, which the tests use as an independent reference.
"""
