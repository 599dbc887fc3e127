"""Forecast next week's daily plays per genre from a smoothed level and weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.cleaning import clean_plays
from playtally.operators.dimensions import get_track_genres
from playtally.operators.tallies import sum_listen_counts, join_catalog
from playtally.sources.tables import read_tables
from playtally.storage.scratch import materialize

DAYS_PER_WEEK = 7
# Exponential decay factors per week. The level changes quickly, while seasonality changes slowly.
LEVEL_DECAY = 0.4
SEASONALITY_DECAY = 0.9


def count_daily_genre_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return ``listen_count`` per date and genre, counting a play once per genre of its track."""
    play_counts = clean_plays(plays).select(
        "date", "track_id", F.lit(1).alias("listen_count")
    )
    return sum_listen_counts(
        join_catalog(play_counts, get_track_genres(songs), "inner").drop("track_id")
    )


def forecast_week(daily_plays: DataFrame, start: date) -> DataFrame:
    """Forecast the seven days from ``start`` for each genre played before that date.

    Seasonality is pooled across genres, as most have too few plays to estimate their own. The
    output also includes the actual count and a seasonal naive baseline (the count a week earlier).
    """
    daily_plays = materialize(daily_plays).withColumn(
        "offset", F.datediff("date", F.lit(start))
    )
    history = daily_plays.where("offset < 0").withColumns(
        {
            "weekday": F.pmod("offset", DAYS_PER_WEEK),
            "weeks_ago": F.expr(f"(-offset - 1) div {DAYS_PER_WEEK}"),
        }
    )
    seasonality, history_days = _estimate_weekly_seasonality(history)
    effective_weeks = sum(
        LEVEL_DECAY ** (lag // DAYS_PER_WEEK) * seasonality[-1 - lag % DAYS_PER_WEEK]
        for lag in range(history_days)
    )
    weighted_plays = F.sum(
        F.col("listen_count") * F.pow(F.lit(LEVEL_DECAY), "weeks_ago")
    )
    forecasts = (
        history.groupBy("track_genre")
        .agg((weighted_plays / effective_weeks).alias("level"))
        .select("*", F.posexplode(F.lit(seasonality)).alias("weekday", "share"))
    )
    observed = (
        daily_plays.where(F.col("offset").between(-DAYS_PER_WEEK, DAYS_PER_WEEK - 1))
        .groupBy("track_genre", F.pmod("offset", DAYS_PER_WEEK).alias("weekday"))
        .agg(
            F.expr("sum(listen_count) FILTER (WHERE offset >= 0) AS actual_count"),
            F.expr("sum(listen_count) FILTER (WHERE offset < 0) AS naive_count"),
        )
    )
    return (
        forecasts.join(observed, ["track_genre", "weekday"], "left")
        .fillna(0)
        .select(
            "track_genre",
            F.date_add(F.lit(start), "weekday").alias("date"),
            "actual_count",
            "naive_count",
            F.expr("level * share AS forecast_count"),
        )
    )


def _estimate_weekly_seasonality(history: DataFrame) -> tuple[list[float], int]:
    """Return each weekday's share of weekly plays and the length of the history in days."""
    weighted_plays = F.sum(
        F.col("listen_count") * F.pow(F.lit(SEASONALITY_DECAY), "weeks_ago")
    )
    rows = history.groupBy("weekday").agg(weighted_plays, -F.min("offset")).collect()
    history_days = max((span for *_, span in rows), default=1)
    weights = [0.0] * DAYS_PER_WEEK
    for lag in range(history_days):
        weights[-1 - lag % DAYS_PER_WEEK] += SEASONALITY_DECAY ** (lag // DAYS_PER_WEEK)
    means = {weekday: total / weights[weekday] for weekday, total, _ in rows if total}
    # Impute weekdays that the history does not cover with the overall mean.
    overall_mean = sum(means.values()) / len(means) if means else 1.0
    levels = [
        means.get(day, 0.0 if weights[day] and means else overall_mean)
        for day in range(DAYS_PER_WEEK)
    ]
    return [level / sum(levels) for level in levels], history_days


def genre_play_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 7, 8)
) -> DataFrame:
    """Return forecast and actual daily plays per genre for the week beginning at ``start``."""
    return forecast_week(
        count_daily_genre_plays(*read_tables(spark, data_dir, "plays", "songs")), start
    )
