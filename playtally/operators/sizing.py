"""Size estimates for choosing join strategies and task counts. Neither affects query results."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.storage.scratch import materialize

# Spark's default of 10 MB would shuffle all plays rather than broadcast 200,000 songs.
MAX_BROADCAST_FILE_BYTES = 32 << 20
# Repetitive data can decompress to thousands of times its file size, so check in-memory size too.
MAX_BROADCAST_MEMORY_BYTES = 256 << 20
SINGLE_TASK_BYTES = 2 << 20
BYTES_PER_FIELD = 16
# Approximate ratio of in-memory row size to compressed shuffle size.
MEMORY_TO_SHUFFLE_RATIO = 4
KEY_BUCKETS = 1024
_VARIABLE_LENGTH_TYPES = ("string", "binary", "array", "map", "struct")


class SizedJoinSide(NamedTuple):
    """A join side and whether it ``fits`` the broadcast limits, measured once for reuse."""

    rows: DataFrame
    fits: bool

    def hinted(self) -> DataFrame:
        return F.broadcast(self.rows) if self.fits else with_merge_hint(self.rows)


JoinSide = DataFrame | SizedJoinSide


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _memory_bytes_expr(df: DataFrame) -> str:
    """Build a SQL aggregate that estimates the in-memory size of rows with the schema of ``df``."""
    dtypes = df.dtypes
    variable_length_cols = [
        name for name, dtype in dtypes if dtype.startswith(_VARIABLE_LENGTH_TYPES)
    ]
    length_exprs = [
        f"nvl(octet_length(string(`{name}`)), 0)" for name in variable_length_cols
    ]
    row_bytes = " + ".join([f"{BYTES_PER_FIELD * len(dtypes)}L", *length_exprs])
    return f"nvl(sum({row_bytes}), 0)"


def _get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's broadcast threshold, or ``MAX_BROADCAST_FILE_BYTES`` if it is unset."""
    spark = df.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return MAX_BROADCAST_FILE_BYTES
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def measure_join_sides(
    sides: Sequence[JoinSide], grouped_from: Sequence[DataFrame] = ()
) -> list[SizedJoinSide]:
    """Check in one Spark job which join sides fit the on-disk and in-memory broadcast limits.

    A numeric aggregate is no larger than its ``grouped_from`` source would be with the same schema.
    If the source is small on disk, it is measured instead as an upper bound, avoiding a shuffle.
    """
    size_dfs = []
    for index, (side, source_df) in enumerate(zip_longest(sides, grouped_from)):
        if isinstance(side, SizedJoinSide):
            continue
        threshold, candidates = _get_broadcast_threshold(side), (
            (side,) if source_df is None else (source_df, side)
        )
        probe_df = next(
            (df for df in candidates if estimate_plan_bytes(df) <= threshold), None
        )
        if probe_df is not None:
            # Coalesce only tiny inputs: one task saves a stage but holds all groups of an aggregate.
            probe_df = (
                probe_df.coalesce(1)
                if estimate_plan_bytes(probe_df) <= SINGLE_TASK_BYTES
                else probe_df
            )
            size_dfs.append(probe_df.selectExpr(str(index), _memory_bytes_expr(side)))
    measured_sizes = reduce(DataFrame.union, size_dfs).collect() if size_dfs else []
    broadcast_indices = {
        index for index, size in measured_sizes if size <= MAX_BROADCAST_MEMORY_BYTES
    }
    return [
        (
            side
            if isinstance(side, SizedJoinSide)
            else SizedJoinSide(side, index in broadcast_indices)
        )
        for index, side in enumerate(sides)
    ]


def get_target_task_bytes(spark: SparkSession) -> int:
    """Return the target uncompressed bytes per task, based on the AQE advisory partition size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return MEMORY_TO_SHUFFLE_RATIO * java_utils.byteStringAsBytes(advisory_size)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether a stored table is so small that a second scan costs more than a shuffle."""
    return estimate_plan_bytes(df) * MEMORY_TO_SHUFFLE_RATIO <= get_target_task_bytes(
        df.sparkSession
    )


def tasks_for(spark: SparkSession, uncompressed_bytes: int) -> int:
    """Return a task count, in full waves, that keeps each task within ``get_target_task_bytes``."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        math.ceil(uncompressed_bytes / get_target_task_bytes(spark) / cores), 1
    )


def estimate_memory_bytes(df: DataFrame, row_count: int) -> int:
    """Estimate the in-memory size of ``row_count`` rows, assuming short strings (IDs, names)."""
    weighted_fields = sum(
        3 if dtype.startswith(_VARIABLE_LENGTH_TYPES) else 1 for _, dtype in df.dtypes
    )
    return row_count * weighted_fields * BYTES_PER_FIELD


def measure_size_and_skew(df: DataFrame, key: str) -> tuple[int, int]:
    """Return the in-memory size and the largest hash bucket's excess over the mean, in bytes."""
    buckets = df.groupBy(F.pmod(F.hash(key), KEY_BUCKETS))
    bucket_sizes = buckets.agg(F.expr(_memory_bytes_expr(df)).alias("size"))
    total_bytes, max_bucket_bytes = bucket_sizes.selectExpr(
        "nvl(sum(size), 0)", "nvl(max(size), 0)"
    ).first()
    return total_bytes, max_bucket_bytes - total_bytes // KEY_BUCKETS


def with_merge_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, as Spark would otherwise pick a strategy by compressed size."""
    return df.hint("merge")


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, otherwise a sort-merge join hint."""
    return measure_join_sides([df])[0].hinted()


def materialize_for_sizing(df: DataFrame) -> DataFrame:
    """Materialize a small subset of a large table so that estimates reflect the subset's size."""
    return (
        df if estimate_plan_bytes(df) <= MAX_BROADCAST_FILE_BYTES else materialize(df)
    )
