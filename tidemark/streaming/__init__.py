"""Structured Streaming versions of the jobs.

Each job reads topics (directories of Parquet files, or any streaming DataFrame),
writes each micro-batch idempotently under ``batch=<id>`` folders through
``foreachBatch``, and resumes from its checkpoint. ``run_available`` drives a query
over everything available and waits for it to finish.
"""
