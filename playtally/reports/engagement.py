"""Engagement reports: listening volume, session duration and frequency.

Plays are reduced to one row per listener and day, week or genre before any window function in this
module runs, so high-volume shared accounts do not cause data skew.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import utc_date, week_start
from playtally.operators.cleaning import clean_plays
from playtally.operators.dimensions import get_track_lengths_and_genres
from playtally.operators.joins import join_dimensions
from playtally.operators.ranking import exact_median
from playtally.operators.sessions import compute_session_durations, sessions
from playtally.sources.tables import Inputs, read_inputs, read_table, read_tables
from playtally.storage.scratch import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, splitting at inactivity gaps of more than 30 minutes."""
    return sessions(*read_tables(spark, data_dir, "plays", "songs"))


def compute_daily_session_stats(durations: DataFrame) -> DataFrame:
    """Compute session count, mean and exact median duration, and mean plays per start date."""
    histogram = materialize(
        durations.groupBy(utc_date("session_start").alias("date"), "seconds").agg(
            F.count("*").alias("sessions"), F.sum("listen_count").alias("plays")
        )
    )
    means = histogram.groupBy("date").agg(
        F.expr("sum(sessions) AS session_count"),
        F.expr("sum(seconds * sessions) / sum(sessions) AS avg_session_seconds"),
        F.expr("sum(plays) / sum(sessions) AS avg_plays_per_session"),
    )
    return means.join(
        exact_median(histogram, "date", "seconds", "sessions"), "date"
    ).selectExpr(
        "date",
        "session_count",
        "avg_session_seconds",
        "median AS median_session_seconds",
        "avg_plays_per_session",
    )


def avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average and median session duration per day."""
    return compute_daily_session_stats(
        compute_session_durations(*read_tables(spark, data_dir, "plays", "songs"))
    )


def _compute_listening_profiles(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each listener's distinct track count, listening seconds and most played genre."""
    catalog = get_track_lengths_and_genres(songs)
    play_counts = clean_plays(plays).groupBy("user_id", "track_id").count()
    # A track's plays count toward each of its genres. The track and duration totals use only its
    # first genre to avoid double counting.
    genre_totals = (
        join_dimensions(play_counts, {"track_id": catalog}, profile=plays)
        .select("*", F.posexplode_outer("genres").alias("place", "genre"))
        .withColumn("once", F.expr("nvl(place, 0) = 0"))
        .groupBy("user_id", "genre")
        .agg(
            F.expr("sum(count) AS votes"),
            F.expr("count_if(once) AS tracks"),
            F.expr("sum(if(once, count * length, 0)) AS seconds"),
        )
    )
    top_genre = F.min(
        F.when(F.col("genre").isNotNull(), F.struct(-F.col("votes"), "genre"))
    )
    return genre_totals.groupBy("user_id").agg(
        F.sum("tracks").alias("distinct_tracks"),
        F.sum("seconds").alias("listening_seconds"),
        top_genre["genre"].alias("top_genre"),
    )


def summarize_listeners(inputs: Inputs) -> DataFrame:
    """Return one row per user who is registered or has plays, counting each clean play once."""
    activity = (
        clean_plays(inputs.plays)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("listen_count"),
            F.count_distinct("date").alias("active_days"),
            F.min("listen_time").alias("first_listen"),
            F.max("listen_time").alias("last_listen"),
        )
    )
    registered_users = inputs.users.select("user_id").dropna().distinct()
    metric_cols = [
        "listen_count",
        "active_days",
        "distinct_tracks",
        "listening_seconds",
    ]
    return (
        activity.join(
            _compute_listening_profiles(inputs.plays, inputs.songs), "user_id"
        )
        .join(registered_users.withColumn("registered", F.lit(True)), "user_id", "full")
        .fillna({"registered": False, **dict.fromkeys(metric_cols, 0)})
        .select(
            "user_id",
            "registered",
            *metric_cols,
            "first_listen",
            "last_listen",
            "top_genre",
        )
    )


def user_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement statistics per user, including users with no plays."""
    return summarize_listeners(read_inputs(spark, data_dir))


def _get_active_days(plays: DataFrame) -> DataFrame:
    return clean_plays(plays).select("user_id", "date").distinct()


def active_listeners(plays: DataFrame) -> DataFrame:
    """Count exact distinct listeners in the 1, 7 and 28 days ending on each day with plays.

    Each active day starts an interval that ends at the listener's next active day, capped at the
    longest window. Counting intervals by start date and length turns the rolling distinct counts
    into sums over a small table whose size depends only on the date range.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    next_active_date = F.lead("date").over(
        Window.partitionBy("user_id").orderBy("date")
    )
    interval_counts = (
        _get_active_days(plays)
        .withColumn(
            "days",
            F.least(F.datediff(next_active_date, "date"), F.lit(max_window_days)),
        )
        .groupBy("date", "days")
        .count()
    )
    return (
        interval_counts.withColumn("age", F.expr("explode(sequence(0, days - 1))"))
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            *(
                F.expr(f"sum(if(age < {n}, count, 0)) AS active_{n}d")
                for n in ACTIVITY_WINDOW_DAYS
            )
        )
        .where("active_1d > 0")
        .withColumn("stickiness", F.expr(f"active_1d / active_{max_window_days}d"))
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, 7-day and 28-day active listener counts per day."""
    return active_listeners(read_table(spark, data_dir, "plays"))


def compute_weekly_churn(plays: DataFrame) -> DataFrame:
    """Count active, new, retained, returned and lapsed listeners for each week with plays.

    A listener is new in their first week, retained if also active the previous week, and returned
    after a gap. Lapsed listeners were active the previous week but not the current one.
    """
    previous_active_week = F.lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    weekly_counts = (
        clean_plays(plays)
        .select("user_id", week_start("date").alias("week_start"))
        .distinct()
        .withColumn("days_away", F.datediff("week_start", previous_active_week))
        .groupBy("week_start")
        .agg(
            F.expr("count(*) AS active_listeners"),
            F.expr("count_if(days_away IS NULL) AS new_listeners"),
            F.expr("count_if(days_away = 7) AS retained_listeners"),
            F.expr("count_if(days_away > 7) AS returned_listeners"),
        )
    )
    previous_counts = weekly_counts.selectExpr(
        "date_add(week_start, 7) AS week_start", "active_listeners AS before"
    )
    return (
        weekly_counts.join(previous_counts, "week_start", "left")
        .withColumn(
            "lapsed_listeners", F.zeroifnull("before") - F.col("retained_listeners")
        )
        .drop("before")
    )


def weekly_listener_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly audience change into new, retained, returned and lapsed listeners."""
    return compute_weekly_churn(read_table(spark, data_dir, "plays"))


def compute_cohort_retention(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the active share of each weekly sign-up cohort by weeks since sign-up."""
    cohorts = (
        users.dropna(subset=["user_id", "created_at"])
        .groupBy("user_id")
        .agg(week_start(F.min("created_at")).alias("cohort_week"))
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    active_counts = (
        clean_plays(plays)
        .select("user_id", week_start("date").alias("week"))
        .distinct()
        .join(cohorts, "user_id")
        .where("week >= cohort_week")
        .groupBy(
            "cohort_week", F.expr("int(datediff(week, cohort_week) / 7) AS week_offset")
        )
        .agg(F.count("*").alias("active_users"))
    )
    return active_counts.join(cohort_sizes, "cohort_week").selectExpr(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_users",
        "active_users / cohort_size AS retention",
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-by-week retention for each weekly sign-up cohort."""
    return compute_cohort_retention(*read_tables(spark, data_dir, "plays", "users"))


def compute_listening_streaks(plays: DataFrame) -> DataFrame:
    """Count each listener's streaks of consecutive active days and find the longest and current."""
    # Gaps and islands: the date minus its row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("date"))
    streaks = (
        _get_active_days(plays)
        .withColumn("run", F.date_sub("date", row_number))
        .groupBy("user_id", "run")
        .agg(
            *map(
                F.expr,
                ["int(count(*)) AS days", "min(date) AS start", "max(date) AS last"],
            )
        )
    )
    is_current = F.col("last") == streaks.agg(F.max("last")).scalar()
    return (
        streaks.withColumn("current", F.when(is_current, F.col("days")).otherwise(0))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("streak_count"),
            F.max("days").alias("longest_days"),
            F.expr("min_by(start, struct(-days, start)) AS longest_start"),
            F.max("current").alias("current_days"),
        )
    )


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listener's longest and current streak of consecutive listening days."""
    return compute_listening_streaks(read_table(spark, data_dir, "plays"))
