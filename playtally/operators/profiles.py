"""Control totals and data-quality profiles of the inputs, each in one pass over its table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.parsing import to_number
from playtally.operators.cleaning import (
    clean_plays,
    delay_days,
    is_valid_play,
    parse_plays,
)
from playtally.operators.dimensions import aggregate_song_listings, count_user_rows
from playtally.operators.joins import join_dimensions, union_all
from playtally.operators.sizing import with_join_hint
from playtally.schemas import PLAY_FIELDS
from playtally.sources.tables import Inputs


def row_counts(inputs: Inputs) -> DataFrame:
    """Return ``row_count`` per ``input_name``: users, songs and streamsN for each source."""
    row_count = F.count("*").alias("row_count")
    source_counts = inputs.plays.groupBy("source_no").agg(row_count)
    return union_all(
        [
            inputs.users.select(F.lit("users").alias("input_name"), row_count),
            inputs.songs.select(F.lit("songs").alias("input_name"), row_count),
            source_counts.selectExpr(
                "concat('streams', source_no) AS input_name", "row_count"
            ),
        ]
    )


def profile_nulls(plays: DataFrame) -> DataFrame:
    """Count nulls after parsing, and those due to parse failures, per source and required column."""
    counts = (
        parse_plays(plays.withColumn("has_text", F.col("listen_time").isNotNull()))
        .groupBy("source_no")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(has_text AND listen_time IS NULL) AS invalid_times"),
            *(F.count_if(F.isnull(name)).alias(name) for name in PLAY_FIELDS),
        )
    )
    column_counts = counts.unpivot(
        ["source_no", "row_count", "invalid_times"],
        list(PLAY_FIELDS),
        "column_name",
        "null_count",
    )
    return column_counts.selectExpr(
        "source_no",
        "column_name",
        "row_count",
        "null_count",
        "if(column_name = 'listen_time', invalid_times, 0) AS invalid_count",
        "null_count > 0 AS warning",
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys with their total and distinct row counts."""
    return (
        df.dropna(subset=key)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variant_count"))
        .where("row_count > 1")
    )


def reconcile_row_counts(inputs: Inputs) -> DataFrame:
    """Reconcile raw and processed row counts through cleaning and joins, per delivery and source."""
    dimensions = {
        "user_id": count_user_rows(inputs.users),
        "track_id": aggregate_song_listings(inputs.songs),
    }
    plays = (
        parse_plays(inputs.plays)
        .withColumn("clean", is_valid_play())
        .drop("listen_time", "date")
    )
    counts = (
        join_dimensions(plays, dimensions, profile=inputs.plays)
        .groupBy("delivery_date", "source_no")
        .agg(
            F.expr("count(*) AS raw_rows"),
            F.expr("count_if(clean) AS clean_rows"),
            F.expr("count_if(clean AND copies IS NULL) AS no_user_rows"),
            F.expr("count_if(clean AND listings IS NULL) AS no_song_rows"),
            F.expr(
                "sum(if(clean, nvl(copies, 1) * nvl(listings, 1), 0)) AS processed_rows"
            ),
        )
    )
    return counts.selectExpr(
        "delivery_date",
        "source_no",
        "raw_rows",
        "raw_rows - clean_rows AS dropped_rows",
        "clean_rows",
        "no_user_rows",
        "no_song_rows",
        "processed_rows - clean_rows AS added_rows",
        "processed_rows",
    )


def find_unmatched_ids(inputs: Inputs) -> DataFrame:
    """Find users and tracks (``kind``) that have clean plays but are missing from their export.

    Plays are aggregated per id first, so the anti-join has no hot keys.
    """
    play_stats = (
        clean_plays(inputs.plays)
        .groupingSets([["user_id"], ["track_id"]], "user_id", "track_id")
        .agg(
            F.count("*").alias("listen_count"),
            F.min("listen_time").alias("first_listen"),
            F.max("listen_time").alias("last_listen"),
        )
        .selectExpr(
            "if(user_id IS NULL, 'track', 'user') AS kind",
            "coalesce(track_id, string(user_id)) AS key_value",
            "listen_count",
            "first_listen",
            "last_listen",
        )
    )
    user_ids = inputs.users.selectExpr("'user' AS kind", "string(user_id) AS key_value")
    track_ids = inputs.songs.selectExpr("'track' AS kind", "track_id AS key_value")
    known_ids = with_join_hint(user_ids.unionByName(track_ids).distinct())
    return play_stats.join(known_ids, ["kind", "key_value"], "left_anti")


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, numeric and invalid counts, plus min, max and mean, for each string column."""
    parsed = df.withColumns({f"{name}_number": to_number(name) for name in columns})
    summaries = [F.expr(f"""struct(
                '{name}' AS column_name,
                count(*) - count(`{name}`) AS null_count,
                count(`{name}_number`) AS number_count,
                count(`{name}`) - count(`{name}_number`) AS invalid_count,
                min(`{name}_number`) AS min_value,
                max(`{name}_number`) AS max_value,
                avg(`{name}_number`) AS mean_value
            )""") for name in columns]
    return parsed.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )


def profile_delivery_delays(plays: DataFrame) -> DataFrame:
    """Return clean and resent play counts and cumulative share, per source and delay in days."""
    play_key = ["user_id", "track_id", "listen_time"]
    # Aggregate duplicates first so the window sees one row per play, delivery and source.
    delivery_counts = (
        clean_plays(plays)
        .groupBy(*play_key, "date", "delivery_date", "source_no")
        .count()
    )
    first_delivery = F.min("delivery_date").over(Window.partitionBy(*play_key))
    delays = (
        delivery_counts.withColumn("resent", F.col("delivery_date") > first_delivery)
        .groupBy("source_no", delay_days().alias("delay_days"))
        .agg(
            F.sum("count").alias("listen_count"),
            F.expr("sum(if(resent, count, 0)) AS resent_count"),
        )
    )
    source_window = Window.partitionBy("source_no")
    listen_total = F.sum("listen_count")
    cumulative_share = listen_total.over(
        source_window.orderBy("delay_days")
    ) / listen_total.over(source_window)
    return delays.withColumn("cumulative_share", cumulative_share)
