"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job stores its checkpoint and tables in one output directory, and resumes from the checkpoint when
rerun on that directory. Functions that take ``(spark, data_dir)`` replay an entire feed into a new directory
and return the final table.
"""
