"""Playback time, skip and concurrency reports. Plays record only a start, so ends are inferred."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import SECONDS_PER_DAY, seconds_between, utc_date
from playtally.operators.cleaning import clean_plays
from playtally.operators.dimensions import (
    get_track_lengths,
    get_track_lengths_and_genres,
)
from playtally.operators.joins import join_dimensions
from playtally.operators.ranking import first_per_group, build_rank_order
from playtally.operators.sessions import pair_consecutive_plays
from playtally.schemas import PLAY_FIELDS
from playtally.sources.tables import read_tables

# A play counts as skipped if it is interrupted in under this many seconds.
SKIP_THRESHOLD_SECONDS = 30
# 9999-12-31 23:59:59, the maximum supported timestamp.
MAX_EPOCH_SECONDS = 253_402_300_799


def compute_actual_play_time(
    plays: DataFrame, songs: DataFrame, skip_seconds: int = SKIP_THRESHOLD_SECONDS
) -> DataFrame:
    """Compute distinct plays, full and actual play time, and skip rate per day and genre.

    A play lasts until the track ends or the listener starts another, whichever comes first.
    """
    catalog = get_track_lengths_and_genres(songs)
    played_seconds = F.least("length", seconds_between("listen_time", "next_time"))
    is_skipped = played_seconds < F.least("length", F.lit(skip_seconds))
    return (
        join_dimensions(
            pair_consecutive_plays(plays), {"track_id": catalog}, "inner", profile=plays
        )
        .withColumn("track_genre", F.explode("genres"))
        .groupBy(utc_date("listen_time").alias("date"), "track_genre")
        .agg(
            F.count("*").alias("distinct_plays"),
            F.sum("length").alias("full_seconds"),
            F.sum(played_seconds).alias("heard_seconds"),
            F.avg(is_skipped.cast("double")).alias("skip_rate"),
        )
    )


def heard_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's actual play time with the full track lengths used by the KPIs."""
    return compute_actual_play_time(*read_tables(spark, data_dir, "plays", "songs"))


def compute_daily_peak_concurrency(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Find each day's peak number of concurrent distinct plays and the first second it occurs.

    A play lasts for its track length rounded up to whole seconds, with a minimum of one. Start and
    end events are summed per second, so a day's running sum covers at most 86,400 rows. Plays that
    span midnight are split at each day boundary, so every day can be computed independently.
    """
    distinct_plays = clean_plays(plays).select(*PLAY_FIELDS).distinct()
    play_starts = distinct_plays.select(
        "track_id", F.unix_seconds("listen_time").alias("start")
    )
    stop = F.expr(
        f"start + ceil(least(greatest(length, 1), {MAX_EPOCH_SECONDS} - start))"
    )
    first_day, last_day = (
        F.floor(F.col(name) / SECONDS_PER_DAY) for name in ("start", "stop")
    )
    deltas = (
        join_dimensions(
            play_starts, {"track_id": get_track_lengths(songs)}, profile=plays
        )
        .withColumn("stop", stop)
        .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .withColumn("start", F.greatest("start", F.col("day") * SECONDS_PER_DAY))
        .withColumn("stops", (F.col("day") == last_day).cast("int"))
        .selectExpr("stack(2, start, 1, stop, -stops) AS (at, change)")
        .groupBy(F.timestamp_seconds("at").alias("peak_time"))
        .agg(F.sum("change").alias("change"))
        .withColumn("date", utc_date("peak_time"))
    )
    running_total = F.sum("change").over(
        Window.partitionBy("date").orderBy("peak_time")
    )
    concurrency = deltas.select("date", running_total.alias("peak_plays"), "peak_time")
    order = build_rank_order("peak_plays", "peak_time")
    return first_per_group(concurrency.where("peak_plays > 0"), ["date"], order)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's peak concurrent plays and the time of the peak, for capacity planning."""
    return compute_daily_peak_concurrency(
        *read_tables(spark, data_dir, "plays", "songs")
    )
