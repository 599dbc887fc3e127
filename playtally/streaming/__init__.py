"""Structured Streaming jobs over incoming play files.

Functions taking ``(spark, data_dir)`` replay a plays table through a job, restarting it from its
checkpoint between batches, and return the job's final output.
"""
