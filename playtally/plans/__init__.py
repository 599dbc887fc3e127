"""Batch jobs that read inputs, write tables and are safe to rerun after an interruption.

Functions taking ``(spark, data_dir)`` run a job on a directory of tables and return rows read back
from its output. By default, they write to a new directory under ``spark.checkpoint.dir``.
"""
