"""Ranks and order statistics within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIE_BUCKETS = 256


def build_rank_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Build a sort order: ``measure`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [F.desc(measure), *map(F.asc_nulls_last, tiebreakers)]


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str,
    limit: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``rank_col``, keeping the top ``limit`` rows if given.

    With a limit, Spark prunes rows outside the top N before the shuffle, so groups may be of any
    size. Without one, use this only on groups that are known to be small.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked if limit is None else ranked.where(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    return rank_within_groups(df, group_cols, order, "_place", limit=1).drop("_place")


def rank_within_large_groups(
    df: DataFrame, group_col: str, count_col: str, key: str
) -> DataFrame:
    """Add each row's ``position`` in its group by descending ``count_col``, for groups of any size.

    Rows are bucketed by count and a hash of ``key``, then ranked within each bucket; only the
    bucket sizes pass through a single task. Ties are therefore ordered by hash bucket.
    """
    bucket_cols = [group_col, count_col, "_piece"]
    bucketed = df.withColumn("_piece", F.pmod(F.hash(key), TIE_BUCKETS))
    cumulative_window = Window.partitionBy(group_col).orderBy(
        F.desc(count_col), "_piece"
    )
    offsets = (
        bucketed.groupBy(*bucket_cols)
        .agg(F.count("*").alias("_rows"))
        .select(
            *bucket_cols,
            (F.sum("_rows").over(cumulative_window) - F.col("_rows")).alias("_before")
        )
    )
    return (
        rank_within_groups(bucketed, bucket_cols, [F.asc(key)], "_place")
        .join(offsets, bucket_cols)
        .select(*df.columns, F.expr("_before + _place AS position"))
    )


def exact_median(
    histogram: DataFrame, group_col: str, value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` of ``value_col``, with frequencies in ``weight_col``.

    Spark's built-in median holds all of a group's values in one task. This version bins values by
    nearest integer, finds the one or two bins that contain the median, and sorts only their values.
    """
    binned = histogram.withColumn("_bin", F.rint(value_col))
    group_window = Window.partitionBy(group_col)
    group_size = F.sum("_rows").over(group_window)
    median_bins = (
        binned.groupBy(group_col, "_bin")
        .agg(F.sum(weight_col).alias("_rows"))
        .withColumns(
            {
                "_before": F.sum("_rows").over(group_window.orderBy("_bin"))
                - F.col("_rows"),
                "_lower": F.floor((group_size + 1) / 2),
                "_upper": F.floor(group_size / 2) + 1,
            }
        )
        .where("_before < _upper AND _before + _rows >= _lower")
    )
    bin_window = Window.partitionBy(group_col, "_bin").orderBy(value_col)
    candidates = binned.join(median_bins, [group_col, "_bin"]).withColumn(
        "_reached", F.col("_before") + F.sum(weight_col).over(bin_window)
    )
    lower, upper = (
        F.min(F.when(F.col("_reached") >= F.col(position), F.col(value_col)))
        for position in ("_lower", "_upper")
    )
    return candidates.groupBy(group_col).agg(((lower + upper) / 2).alias("median"))
