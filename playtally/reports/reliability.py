"""Reports on how incomplete deliveries, late-arriving plays and duplicates affect daily KPIs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.operators import tallies
from playtally.operators.cleaning import clean_plays, is_on_time
from playtally.operators.dimensions import get_track_genres
from playtally.operators.enrichment import genre_plays
from playtally.operators.ranking import (
    first_per_group,
    build_rank_order,
    rank_within_groups,
)
from playtally.operators.sizing import with_join_hint
from playtally.schemas import PLAY_FIELDS
from playtally.sources.tables import Inputs, read_inputs, read_table, read_tables


def detect_volume_anomalies(
    plays: DataFrame, lookback_days: int = 7, tolerance: float = 2.0
) -> DataFrame:
    """Compare each source's row count with its baseline for every day since its first delivery.

    The baseline is the median row count of its deliveries in the preceding ``lookback_days``.
    ``status`` is "missing" if there are no rows, "low" or "high" if the count differs from the
    baseline by more than a factor of ``tolerance``, and "normal" otherwise.
    """
    counts = plays.groupBy("source_no", "delivery_date").agg(
        F.count("*").alias("row_count")
    )
    date_spine = (
        counts.groupBy("source_no")
        .agg(F.min("delivery_date").alias("first_day"))
        .withColumn("last_day", counts.agg(F.max("delivery_date")).scalar())
        .select(
            "source_no",
            F.explode(F.sequence("first_day", "last_day")).alias("delivery_date"),
        )
    )
    lookback_window = (
        Window.partitionBy("source_no")
        .orderBy("delivery_date")
        .rowsBetween(-lookback_days, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count < baseline / tolerance, "low")
        .when(row_count > baseline * tolerance, "high")
        .otherwise("normal")
    )
    return (
        date_spine.join(counts, ["source_no", "delivery_date"], "left")
        .withColumn("usual_rows", F.percentile("row_count", 0.5).over(lookback_window))
        .fillna({"row_count": 0})
        .withColumn("status", status)
    )


def delivery_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, truncated or oversized deliveries, which header validation cannot detect."""
    return detect_volume_anomalies(read_table(spark, data_dir, "plays"))


def compute_restatements(inputs: Inputs) -> DataFrame:
    """Compare each genre's current daily plays and rank with those first published the next day."""
    plays = clean_plays(inputs.plays).withColumn("prompt", is_on_time())
    counts = (
        tallies.genre_totals(inputs.with_plays(plays), ["prompt"])
        .groupBy("date", "track_genre")
        .agg(
            F.expr("sum(if(prompt, listen_count, 0)) AS first_count"),
            F.expr("sum(listen_count) AS final_count"),
        )
    )
    for version in ("first", "final"):
        order = build_rank_order(f"{version}_count", "track_genre")
        counts = rank_within_groups(counts, ["date"], order, f"{version}_rank")
    return counts.withColumns(
        {
            "first_rank": F.expr("if(first_count > 0, first_rank, NULL)"),
            "late_share": F.expr("(final_count - first_count) / final_count"),
        }
    )


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving plays changed daily genre rankings, to identify days to backfill."""
    return compute_restatements(read_inputs(spark, data_dir))


def compute_duplicate_inflation(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count clean plays per day and genre, before and after deduplication."""
    track_counts = (
        clean_plays(plays)
        .groupBy(*PLAY_FIELDS, "date")
        .count()
        .groupBy("date", "track_id")
        .agg(F.sum("count").alias("listen_count"), F.count("*").alias("distinct_plays"))
    )
    return (
        track_counts.join(with_join_hint(get_track_genres(songs)), "track_id")
        .groupBy("date", "track_genre")
        .agg(*(F.sum(name).alias(name) for name in ("listen_count", "distinct_plays")))
        .withColumn(
            "repeat_share", F.expr("(listen_count - distinct_plays) / listen_count")
        )
    )


def repeat_play_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each genre's daily plays that are duplicates."""
    return compute_duplicate_inflation(*read_tables(spark, data_dir, "plays", "songs"))


def find_top_listeners(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Find the account with the most plays per day and known genre, and its share of the total.

    A play counts once for each genre of its track, regardless of duplicate rows in the exports.
    """
    group_cols = ["date", "track_genre"]
    listen_count = F.count("*").alias("listen_count")
    user_totals = (
        genre_plays(plays, songs).groupBy(*group_cols, "user_id").agg(listen_count)
    )
    genre_totals = user_totals.groupBy(*group_cols).agg(
        F.sum("listen_count").alias("all_plays")
    )
    return (
        first_per_group(
            user_totals, group_cols, build_rank_order("listen_count", "user_id")
        )
        .join(genre_totals, group_cols)
        .selectExpr(
            *group_cols,
            "user_id",
            "listen_count",
            "listen_count / all_plays AS genre_share",
        )
    )


def top_listener_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top account's share of daily genre plays, to spot shared or automated accounts."""
    return find_top_listeners(*read_tables(spark, data_dir, "plays", "songs"))
