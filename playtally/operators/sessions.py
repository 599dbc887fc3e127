"""Sessionization and track-to-track transitions, which need each listener's plays in time order.

Most listeners' plays are sorted directly. A shared account can be a hot key with a large share of
all plays, so its plays are first processed in parallel within short time slots, and only the slots
are then sorted per listener.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import MICROS_PER_SECOND, seconds_between, time_bucket
from playtally.operators.cleaning import clean_plays
from playtally.operators.dimensions import get_track_lengths
from playtally.operators.joins import join_dimensions, split_by_hot_keys

# A longer gap than this between the start times of consecutive plays begins a new session.
SESSION_GAP_SECONDS = 30 * 60
HOT_SLOT_SECONDS = 60


def _plays_to_spans(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Convert each clean play to a single-play span, with its track duration in ``seconds``."""
    facts = clean_plays(plays).select("user_id", "track_id", "listen_time")
    return join_dimensions(
        facts, {"track_id": get_track_lengths(songs)}, profile=plays
    ).selectExpr(
        "user_id",
        "track_id",
        "listen_time AS first_play",
        "listen_time AS last_play",
        "1L AS listen_count",
        "nvl(length, 0) AS seconds",
    )


def _span_merge_aggs() -> list[Column]:
    return [
        F.expr("min(first_play) AS first_play"),
        F.expr("max(last_play) AS last_play"),
        F.expr("sum(listen_count) AS listen_count"),
        F.expr("sum(seconds) AS seconds"),
    ]


def _assign_session_numbers(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_no`` to each span. Spans must not overlap or be longer than ``gap_seconds``."""
    user_window = Window.partitionBy("user_id").orderBy("first_play")
    seconds_since_previous = seconds_between(
        F.lag("last_play").over(user_window), "first_play"
    )
    boundary_count = F.count_if(F.col("opens_session")).over(user_window)
    return (
        spans.withColumn("opens_session", seconds_since_previous > gap_seconds)
        .withColumn("session_no", (boundary_count + 1).cast("int"))
        .drop("opens_session")
    )


def _assign_session_numbers_by_slot(spans: DataFrame, gap_seconds: int) -> DataFrame:
    slot_cols = ["user_id", "slot"]
    slotted = spans.withColumn(
        "slot", time_bucket("first_play", min(HOT_SLOT_SECONDS, gap_seconds))
    )
    slot_sessions = _assign_session_numbers(
        slotted.groupBy(*slot_cols).agg(*_span_merge_aggs()), gap_seconds
    )
    track_spans = slotted.groupBy(*slot_cols, "track_id").agg(*_span_merge_aggs())
    return track_spans.join(
        slot_sessions.select(*slot_cols, "session_no"), slot_cols
    ).drop("slot")


def sessions(
    plays: DataFrame, songs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the time span, play count, distinct tracks and listening time per listener session."""

    def aggregate_sessions(spans: DataFrame) -> DataFrame:
        distinct_tracks = F.count_distinct("track_id").alias("distinct_tracks")
        return spans.groupBy("user_id", "session_no").agg(
            *_span_merge_aggs(), distinct_tracks
        )

    regular_spans, hot_spans = split_by_hot_keys(
        _plays_to_spans(plays, songs), "user_id", profile=plays
    )
    return (
        aggregate_sessions(_assign_session_numbers(regular_spans, gap_seconds))
        .unionByName(
            aggregate_sessions(_assign_session_numbers_by_slot(hot_spans, gap_seconds))
        )
        .selectExpr(
            "user_id",
            "session_no",
            "first_play AS session_start",
            "last_play",
            "listen_count",
            "distinct_tracks",
            "seconds AS listening_seconds",
        )
    )


def compute_session_durations(
    plays: DataFrame, songs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute each session's duration in ``seconds``, from its start to the latest play end time.

    No track-level detail is needed, so all plays are pre-aggregated into slots before the shuffle.
    """
    end_micros = F.unix_micros("first_play") + F.col("seconds") * MICROS_PER_SECOND
    slots = (
        _plays_to_spans(plays, songs)
        .groupBy("user_id", time_bucket("first_play", gap_seconds))
        .agg(*_span_merge_aggs(), F.max(end_micros).alias("end_micros"))
    )
    duration = (
        F.max("end_micros") - F.unix_micros(F.min("first_play"))
    ) / MICROS_PER_SECOND
    return (
        _assign_session_numbers(slots, gap_seconds)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first_play").alias("session_start"),
            F.sum("listen_count").alias("listen_count"),
            duration.alias("seconds"),
        )
    )


def _with_next_play(plays: DataFrame, *group_cols: str) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("listen_time", "track_id")
    return plays.withColumns(
        {
            "next_track_id": F.lead("track_id").over(window),
            "next_time": F.lead("listen_time").over(window),
            "is_first": F.lag("listen_time").over(window).isNull(),
        }
    )


def _with_next_play_by_slot(plays: DataFrame) -> DataFrame:
    """Add next-play columns, sending only each slot's first and last play to the per-user window."""
    slotted = plays.distinct().withColumn(
        "slot", time_bucket("listen_time", HOT_SLOT_SECONDS)
    )
    within_slots = _with_next_play(slotted, "user_id", "slot").withColumn(
        "ends_slot", F.isnull("next_time")
    )
    across_slots = _with_next_play(
        within_slots.where("is_first OR ends_slot"), "user_id"
    )
    combined = within_slots.where("NOT ends_slot").unionByName(
        across_slots.where("ends_slot")
    )
    return combined.drop("slot", "ends_slot")


def pair_consecutive_plays(plays: DataFrame) -> DataFrame:
    """Return each distinct clean play with its listener's ``next_track_id`` and ``next_time``.

    Both are null for a listener's last play. Plays with the same timestamp are ordered by track id,
    so duplicates are adjacent and only the last one is kept.
    """
    facts = clean_plays(plays).select("user_id", "listen_time", "track_id")
    regular_plays, hot_plays = split_by_hot_keys(facts, "user_id", profile=plays)
    return (
        _with_next_play(regular_plays, "user_id")
        .unionByName(_with_next_play_by_slot(hot_plays))
        .where("NOT (next_track_id <=> track_id AND next_time <=> listen_time)")
        .drop("is_first")
    )


def transitions(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return ``transition_count`` per ``track_id`` and ``next_track_id``.

    A transition is two consecutive plays of different tracks within one listener's session.
    """
    return (
        pair_consecutive_plays(plays)
        .where("next_track_id != track_id")
        .where(seconds_between("listen_time", "next_time") <= gap_seconds)
        .groupBy("track_id", "next_track_id")
        .agg(F.count("*").alias("transition_count"))
    )
