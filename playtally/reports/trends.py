"""Hourly, daily, weekly and monthly genre trends.

Window functions here run on aggregates (one row per genre and day or hour), never on raw plays.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import iso_weekday, explode_periods, utc_hour, week_start
from playtally.functions.parsing import parse_as_type, to_number
from playtally.operators import tallies
from playtally.operators.kpis import compute_genre_measures
from playtally.operators.ranking import rank_within_groups
from playtally.sources.tables import Inputs, read_inputs


def compute_cumulative_seconds(genre_totals: DataFrame) -> DataFrame:
    """Return daily listening time per genre with its running total."""
    genre_window = Window.partitionBy("track_genre").orderBy("date")
    running_total = F.sum("total_listening_seconds").over(genre_window)
    return genre_totals.select(
        "date",
        "track_genre",
        "total_listening_seconds",
        running_total.alias("cumulative_seconds"),
    )


def cumulative_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative listening time per genre and day."""
    return compute_cumulative_seconds(
        tallies.genre_totals(read_inputs(spark, data_dir))
    )


def compute_genre_growth(genre_totals: DataFrame, window_days: int = 7) -> DataFrame:
    """Rank genres daily by the ratio of plays in the last ``window_days`` to the prior window."""
    genre_window = Window.partitionBy("track_genre").orderBy(F.unix_date("date"))
    recent_count = F.sum("listen_count").over(
        genre_window.rangeBetween(1 - window_days, 0)
    )
    previous_count = F.sum("listen_count").over(
        genre_window.rangeBetween(1 - 2 * window_days, -window_days)
    )
    rolling_counts = genre_totals.dropna(subset="track_genre").select(
        "date",
        "track_genre",
        recent_count.alias("recent_count"),
        F.coalesce(previous_count, F.lit(0)).alias("previous_count"),
    )
    growth = rolling_counts.withColumn(
        "growth", F.try_divide("recent_count", "previous_count")
    )
    order = [F.desc_nulls_last("growth"), F.desc("recent_count"), F.asc("track_genre")]
    return rank_within_groups(growth, ["date"], order, "trend_rank")


def trending_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres each day by rolling week-over-week growth in plays."""
    return compute_genre_growth(tallies.genre_totals(read_inputs(spark, data_dir)))


def compute_period_measures(inputs: Inputs) -> DataFrame:
    """Compute the four genre measures by week and month, counting each listener once per period."""
    totals = tallies.listener_totals(inputs, [explode_periods("date", "week", "month")])
    return compute_genre_measures(totals, ["period", "period_start"])


def period_genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the genre KPIs by week and by month."""
    return compute_period_measures(read_inputs(spark, data_dir))


def aggregate_by_hour_of_week(inputs: Inputs) -> DataFrame:
    """Compute plays, listeners and share of the genre's plays per genre, weekday and UTC hour."""
    grain = [
        iso_weekday("date").alias("weekday"),
        utc_hour("listen_time").alias("hour"),
    ]
    hourly_measures = compute_genre_measures(
        tallies.listener_totals(inputs, grain), ["weekday", "hour"]
    )
    genre_plays = F.sum("listen_count").over(Window.partitionBy("track_genre"))
    share = (F.col("listen_count") / genre_plays).alias("genre_share")
    return hourly_measures.select(
        "track_genre", "weekday", "hour", "listen_count", "unique_listeners", share
    )


def hourly_listening_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of each genre's plays by weekday and hour."""
    return aggregate_by_hour_of_week(read_inputs(spark, data_dir))


def compute_weekly_audio_features(inputs: Inputs) -> DataFrame:
    """Compute play-weighted audio feature averages per genre and week, ignoring invalid values."""
    features = {
        "avg_danceability": to_number("danceability"),
        "avg_energy": to_number("energy"),
        "avg_valence": to_number("valence"),
        "avg_tempo": F.col("tempo"),
        "explicit_share": parse_as_type("explicit", "boolean").cast("double"),
    }
    catalog = (
        inputs.songs.dropna(subset=["track_id", "track_genre"])
        .withColumns(features)
        .groupBy("track_id", "track_genre")
        .agg(
            F.count("*").alias("listings"),
            *(F.sum(name).alias(f"{name}_sum") for name in features),
            *(F.count(name).alias(f"{name}_count") for name in features),
        )
    )
    plays = tallies.build_weighted_plays(
        inputs, [week_start("date").alias("week_start")]
    )
    weighted_means = [
        f"try_divide(sum(listen_count * {name}_sum), sum(listen_count * {name}_count)) AS {name}"
        for name in features
    ]
    return (
        tallies.join_catalog(plays, catalog, "inner")
        .groupBy("week_start", "track_genre")
        .agg(
            F.expr("sum(listen_count * listings) AS listen_count"),
            *map(F.expr, weighted_means),
        )
    )


def genre_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average audio features of played tracks per genre and week."""
    return compute_weekly_audio_features(read_inputs(spark, data_dir))
