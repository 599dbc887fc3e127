"""Dimension views over the users and songs exports, neither of which has a unique key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.parsing import to_number
from playtally.operators.ranking import first_per_group
from playtally.operators.sizing import materialize_for_sizing

MILLIS_PER_SECOND = 1000


def song_duration_seconds() -> Column:
    """Return a listing's duration in seconds; null if ``duration_ms`` is missing or non-numeric."""
    return to_number("duration_ms") / MILLIS_PER_SECOND


def zero_if_no_duration(seconds: Column) -> Column:
    """Apply the KPI rule that a missing duration counts as 0, while a malformed one stays null."""
    return F.when(F.col("duration_ms").isNull(), 0.0).otherwise(seconds)


def count_user_rows(users: DataFrame, *attributes: str) -> DataFrame:
    """Count rows (``copies``) per user and combination of ``attributes``."""
    valid_users = users.dropna(subset="user_id")
    return valid_users.groupBy("user_id", *attributes).agg(F.count("*").alias("copies"))


def find_duplicate_users(users: DataFrame) -> DataFrame:
    """Return the few users with multiple rows. Only these fan out plays in a left join."""
    return materialize_for_sizing(count_user_rows(users).where("copies > 1"))


def aggregate_song_listings(songs: DataFrame, *attributes: str) -> DataFrame:
    """Count ``listings`` and sum their ``listed_seconds`` per track and ``attributes``."""
    return (
        songs.dropna(subset="track_id")
        .groupBy("track_id", *attributes)
        .agg(
            F.count("*").alias("listings"),
            F.sum(zero_if_no_duration(song_duration_seconds())).alias("listed_seconds"),
        )
    )


def get_track_genres(songs: DataFrame) -> DataFrame:
    """Return each track's distinct, non-null genres."""
    return songs.select("track_id", "track_genre").dropna().distinct()


def _max_track_length() -> Column:
    return F.coalesce(F.max(song_duration_seconds()), F.lit(0.0)).alias("length")


def get_track_lengths(songs: DataFrame) -> DataFrame:
    """Return each track's maximum listed ``length`` in seconds, defaulting to 0."""
    return songs.dropna(subset="track_id").groupBy("track_id").agg(_max_track_length())


def get_track_lengths_and_genres(songs: DataFrame) -> DataFrame:
    """Return ``get_track_lengths`` plus each track's sorted, distinct, non-null ``genres``."""
    genres = F.sort_array(F.collect_set("track_genre")).alias("genres")
    return (
        songs.dropna(subset="track_id")
        .groupBy("track_id")
        .agg(_max_track_length(), genres)
    )


def get_track_artists(songs: DataFrame) -> DataFrame:
    """Return each track's distinct artists from the semicolon-separated lists in its listings."""
    exploded_artists = songs.select(
        "track_id", F.explode(F.split("artists", ";")).alias("artist")
    )
    trimmed_artists = exploded_artists.withColumn("artist", F.trim("artist"))
    return trimmed_artists.where("track_id IS NOT NULL AND artist != ''").distinct()


def deduplicate_songs(songs: DataFrame) -> DataFrame:
    """Keep the row with the lowest listing id per track, breaking ties on the other columns."""
    priority_cols = ["id", "track_genre", "duration_ms"]
    sort_cols = priority_cols + [
        name for name in songs.columns if name not in (*priority_cols, "track_id")
    ]
    valid_songs = songs.dropna(subset="track_id")
    return first_per_group(
        valid_songs, ["track_id"], [F.asc_nulls_last(name) for name in sort_cols]
    )


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Keep the row with the earliest sign-up per user, breaking ties on the other columns."""
    sort_cols = ["created_at"] + [
        name for name in users.columns if name not in ("created_at", "user_id")
    ]
    valid_users = users.dropna(subset="user_id")
    return first_per_group(
        valid_users, ["user_id"], [F.asc_nulls_last(name) for name in sort_cols]
    )
