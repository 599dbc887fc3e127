"""Helpers for low-cardinality values, such as dates or sources, used to partition a job's work."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a non-null, low-cardinality column, such as a date."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def split_into_chunks(values: Sequence, num_chunks: int) -> list[Sequence]:
    """Split ordered values into at most ``num_chunks`` non-empty chunks of nearly equal size."""
    bounds = [len(values) * index // num_chunks for index in range(num_chunks + 1)]
    return [values[start:end] for start, end in zip(bounds, bounds[1:]) if start < end]
