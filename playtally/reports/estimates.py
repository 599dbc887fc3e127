"""Low-cost dashboard estimates from fixed-size sketches that merge across tasks and days."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.functions.dates import explode_periods, week_start
from playtally.operators.cleaning import clean_plays
from playtally.operators.enrichment import genre_plays
from playtally.operators.tallies import listener_totals
from playtally.sources.tables import read_inputs, read_table, read_tables
from playtally.storage.parquet import overwrite
from playtally.storage.scratch import new_scratch_path

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
PERCENTILES = (50, 90, 99)
# Number of intermediate groups in the two-stage merge of each week's per-partition top-k sketches.
MERGE_GROUPS = 64


def build_listener_sketches(
    plays: DataFrame, songs: DataFrame, *group_cols: str
) -> DataFrame:
    """Build a HyperLogLog listener ``sketch`` per date, genre and ``group_cols`` of ``plays``."""
    return (
        genre_plays(plays, songs, group_cols, keep_unknown=True)
        .groupBy(*group_cols, "date", "track_genre")
        .agg(F.hll_sketch_agg("user_id", REGISTER_BITS).alias("sketch"))
    )


def approx_unique_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per genre and day."""
    sketches = build_listener_sketches(*read_tables(spark, data_dir, "plays", "songs"))
    estimate = F.hll_sketch_estimate("sketch").alias("approx_listeners")
    return sketches.select("date", "track_genre", estimate)


def estimate_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each genre's weekly, monthly and all-time listeners."""
    return (
        daily_sketches.select(
            explode_periods("date", "week", "month", "all"), "track_genre", "sketch"
        )
        .groupBy("period", "period_start", "track_genre")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_listeners"))
    )


def listener_sketch_rollup(
    spark: SparkSession, data_dir: str, sketch_table: str | None = None
) -> DataFrame:
    """Write a listener sketch per source, day and genre, then roll them up to longer periods."""
    sketches = build_listener_sketches(
        *read_tables(spark, data_dir, "plays", "songs"), "source_no"
    )
    return estimate_reach(
        overwrite(sketches, sketch_table or new_scratch_path(spark, "sketches"))
    )


def compute_listening_percentiles(totals: DataFrame) -> DataFrame:
    """Count listeners and estimate listening time percentiles per genre and day, skipping nulls."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    daily_stats = (
        totals.where("seconds IS NOT NULL")
        .groupBy("date", "track_genre")
        .agg(
            F.count("*").alias("listener_count"),
            F.percentile_approx("seconds", quantiles, PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
    )
    percentile_exprs = [
        f"found[{i}] AS p{p}_seconds" for i, p in enumerate(PERCENTILES)
    ]
    return daily_stats.selectExpr(
        "date", "track_genre", "listener_count", *percentile_exprs
    )


def approx_listening_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper percentiles of time per listener, which are robust to outliers."""
    return compute_listening_percentiles(listener_totals(read_inputs(spark, data_dir)))


def find_frequent_tracks(
    plays: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find tracks with at least ``min_share`` of a week's plays, without shuffling play rows.

    Counts are never underestimated, and are overestimated by at most ``max_error`` times the week's
    plays. There are no false negatives, and no track below ``min_share - max_error`` is returned.
    """
    # The sketch's documented error bound is 3.5 * row count / map size.
    max_items_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    return (
        clean_plays(plays)
        .select(
            week_start("date").alias("week_start"),
            (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
            "track_id",
        )
        .groupBy("week_start", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(track_id, {max_items_tracked}) AS sketch"),
            F.count("*").alias("plays"),
        )
        .groupBy("week_start")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("plays").alias("plays"),
        )
        .selectExpr(
            "week_start", f"inline(approx_top_k_estimate(sketch, {top_k}))", "plays"
        )
        .toDF("week_start", "track_id", "approx_count", "week_plays")
        .where(F.col("approx_count") / F.col("week_plays") >= min_share)
    )


def heavy_hitter_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate counts for tracks with at least 0.5% of a week's plays."""
    return find_frequent_tracks(read_table(spark, data_dir, "plays"))
