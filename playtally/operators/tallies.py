"""Compute aggregates of the processed table without building it.

Joining a play to a user with two rows and a track with three yields six processed rows. To avoid
this fan-out, each dimension is pre-aggregated to a row count per key and the play is weighted by
the product of the counts, so duplicate join keys never inflate the shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.cleaning import clean_plays
from playtally.operators.dimensions import (
    find_duplicate_users,
    aggregate_song_listings,
    count_user_rows,
)
from playtally.operators.joins import join_dimensions
from playtally.operators.sizing import (
    JoinSide,
    SizedJoinSide,
    estimate_plan_bytes,
    measure_join_sides,
    with_merge_hint,
    tasks_for,
)
from playtally.sources.tables import Inputs
from playtally.storage.scratch import materialize

# Approximate size of the song totals, including titles, relative to the plays' size on disk.
TOTALS_TO_FILE_SIZE_RATIO = 12
# Spark's estimate exceeds this value when it has no size statistics.
UNKNOWN_SIZE_BYTES = 1 << 50


def times(measure: str, rows: str) -> Column:
    """Scale ``measure`` by left-join fan-out: the match count in ``rows``, or 1 if unmatched."""
    return F.col(measure) * F.coalesce(rows, F.lit(1))


def _seconds_per_play() -> Column:
    return F.when(F.col("listings").isNull(), 0.0).otherwise(F.col("listed_seconds"))


def _apply_user_weights(
    plays: DataFrame, users: JoinSide, grain: Sequence[Column | str]
) -> DataFrame:
    facts = clean_plays(plays).select(*grain, "user_id", "track_id")
    joined = join_dimensions(facts, {"user_id": users}, profile=plays)
    weight = F.coalesce("copies", F.lit(1))
    return joined.withColumn("listen_count", weight).drop("user_id", "copies")


def build_weighted_plays(inputs: Inputs, grain: Sequence[Column | str]) -> DataFrame:
    """Return ``grain`` and ``track_id`` per clean play, with user fan-out as ``listen_count``."""
    return _apply_user_weights(inputs.plays, find_duplicate_users(inputs.users), grain)


def sum_listen_counts(weighted_plays: DataFrame) -> DataFrame:
    """Sum ``listen_count``, grouping by all other columns."""
    group_cols = [name for name in weighted_plays.columns if name != "listen_count"]
    return weighted_plays.groupBy(*group_cols).agg(
        F.sum("listen_count").alias("listen_count")
    )


def join_catalog(
    weighted_plays: DataFrame, catalog: JoinSide, how: str = "left"
) -> DataFrame:
    """Join weighted plays, which no longer have ``user_id``, to a view of the catalog.

    If the catalog is too large to broadcast, the plays are pre-aggregated. This reduces the shuffle
    and removes the skew caused by popular tracks.
    """
    (side,) = measure_join_sides([catalog])
    return (weighted_plays if side.fits else sum_listen_counts(weighted_plays)).join(
        side.hinted(), "track_id", how
    )


def genre_totals(
    inputs: Inputs, by: Sequence[str] = (), user_attributes: Sequence[str] = ()
) -> DataFrame:
    """Compute ``listen_count`` and ``total_listening_seconds`` by date, genre and given columns."""
    plays, users, songs = inputs
    user_counts = (
        count_user_rows(users, *user_attributes)
        if user_attributes
        else find_duplicate_users(users)
    )
    user_counts, catalog = measure_join_sides(
        [user_counts, aggregate_song_listings(songs, "track_genre")], [users, songs]
    )
    return (
        join_catalog(_apply_user_weights(plays, user_counts, [*by, "date"]), catalog)
        .groupBy(*by, "date", *user_attributes, "track_genre")
        .agg(
            F.sum(times("listen_count", "listings")).alias("listen_count"),
            F.sum(F.col("listen_count") * _seconds_per_play()).alias(
                "total_listening_seconds"
            ),
        )
    )


def _aggregate_play_totals(
    plays: DataFrame, catalog: JoinSide, grain: Sequence[Column | str]
) -> DataFrame:
    facts = clean_plays(plays).select(*grain, "user_id", "track_id")
    return (
        join_dimensions(facts, {"track_id": catalog}, profile=plays)
        .groupBy(*facts.columns[:-2], "track_genre", "user_id")
        .agg(
            F.sum(F.coalesce("listings", F.lit(1))).alias("listen_count"),
            F.sum(_seconds_per_play()).alias("seconds"),
        )
    )


def compute_play_totals(
    plays: DataFrame, songs: DataFrame, grain: Sequence[Column | str]
) -> DataFrame:
    """Compute ``listen_count`` and ``seconds`` by ``grain``, genre and user, joining songs only."""
    (catalog,) = measure_join_sides(
        [aggregate_song_listings(songs, "track_genre")], grouped_from=[songs]
    )
    return _aggregate_play_totals(plays, catalog, grain)


def _estimate_chart_tasks(plays: DataFrame) -> int:
    """Estimate the task count for song totals from the plays' file size, or return 1 if unknown."""
    plan_bytes = estimate_plan_bytes(plays)
    return (
        1
        if plan_bytes >= UNKNOWN_SIZE_BYTES
        else tasks_for(plays.sparkSession, plan_bytes * TOTALS_TO_FILE_SIZE_RATIO)
    )


class Weights(NamedTuple):
    """Row counts per join key for both dimensions: duplicate users and listings per track."""

    users: SizedJoinSide
    songs: SizedJoinSide

    @classmethod
    def of(cls, users: DataFrame, songs: DataFrame, *song_attributes: str) -> "Weights":
        counts = find_duplicate_users(users), aggregate_song_listings(
            songs, *song_attributes
        )
        return cls(*measure_join_sides(counts, grouped_from=(users, songs)))

    def stored(self) -> "Weights":
        """Materialize and measure the weights once for reuse across batches."""
        return Weights(*measure_join_sides([materialize(side.rows) for side in self]))

    def song_totals(self, plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        track_counts = sum_listen_counts(
            _apply_user_weights(plays, self.users, [*by, "date"])
        )
        song_listen_count = times("listen_count", "listings").alias("song_listen_count")
        songs = self.songs.hinted()
        num_tasks = _estimate_chart_tasks(plays)
        if num_tasks > plays.sparkSession.sparkContext.defaultParallelism:
            # Spark would size partitions from the counts alone, before the title join and ranking.
            track_counts = track_counts.repartition(num_tasks, "track_id")
            songs = with_merge_hint(self.songs.rows)
        return track_counts.join(songs, "track_id", "left").select(
            *by, "date", "track_genre", "track_id", "track_name", song_listen_count
        )

    def listener_totals(
        self, plays: DataFrame, grain: Sequence[Column | str] = ("date",)
    ) -> DataFrame:
        """Compute listener totals, joining users after aggregation to avoid heavy-user skew."""
        return (
            _aggregate_play_totals(plays, self.songs, grain)
            .join(self.users.hinted(), "user_id", "left")
            .withColumns(
                {name: times(name, "copies") for name in ("listen_count", "seconds")}
            )
            .drop("copies")
        )


def song_totals(inputs: Inputs, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``song_listen_count`` per ``by``, date, genre, track and track name."""
    weights = Weights.of(inputs.users, inputs.songs, "track_genre", "track_name")
    return weights.song_totals(inputs.plays, by)


def listener_totals(
    inputs: Inputs, grain: Sequence[Column | str] = ("date",)
) -> DataFrame:
    """Sum ``listen_count`` and ``seconds`` by ``grain``, genre and user, joining both dimensions."""
    weights = Weights.of(inputs.users, inputs.songs, "track_genre")
    return weights.listener_totals(inputs.plays, grain)


def merge_listener_totals(
    partial_totals: DataFrame, grain: Sequence[str] = ("date",)
) -> DataFrame:
    """Merge partial listener totals that were computed per source or per batch."""
    return partial_totals.groupBy(*grain, "track_genre", "user_id").agg(
        F.sum("listen_count").alias("listen_count"), F.sum("seconds").alias("seconds")
    )
