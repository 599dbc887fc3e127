"""Event-time streaming aggregations: session windows and sliding windows."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtally.functions.dates import utc_date
from playtally.operators.dimensions import get_track_genres
from playtally.operators.joins import join_dimensions
from playtally.operators.sessions import SESSION_GAP_SECONDS
from playtally.sources.tables import read_table, read_tables
from playtally.storage.keyed_table import KeyedTable
from playtally.storage.scratch import materialize
from playtally.streaming.base import (
    MAX_DELAY_DAYS,
    StreamJob,
    store_batch_totals,
    replay,
    create_scratch_locations,
    filter_on_time_plays,
)


@dataclass(frozen=True)
class SessionJob(StreamJob):
    """Builds listening sessions, which late plays may extend or merge.

    A session stays in the state store until the watermark passes its end. Only then is it appended
    to the table, so stored sessions are final. This assumes deliveries arrive in date order, so that
    future on-time plays trail the latest event time by less than the allowed lateness plus one day.
    Plays from a delivery delayed beyond that are dropped and reported.
    """

    gap_seconds: int = SESSION_GAP_SECONDS

    @property
    def table(self) -> str:
        return f"{self.folder}/closed_sessions"

    def writer(self) -> DataStreamWriter:
        session_window = F.session_window("listen_time", f"{self.gap_seconds} seconds")
        plays = filter_on_time_plays(self.inbox.stream())
        watermark_delay = f"{MAX_DELAY_DAYS + 1} days"
        counts_df = (
            plays.withWatermark("listen_time", watermark_delay)
            .groupBy("user_id", session_window)
            .count()
        )
        return (
            self._described(counts_df)
            .writeStream.format("parquet")
            .option("path", self.table)
        )

    def open_sessions(self) -> DataFrame:
        """Read the sessions that are not yet final from the checkpointed state store."""
        state_df = self.spark.read.format("statestore").load(self.checkpoint)
        return self._described(state_df.select("value.*"))

    def read(self) -> DataFrame:
        open_df = self.open_sessions()
        return (
            self.spark.read.schema(open_df.schema)
            .parquet(self.table)
            .unionByName(open_df)
        )

    def _described(self, counts_df: DataFrame) -> DataFrame:
        """Select the output columns. Spark's session window ends one gap after the last play."""
        last_play_micros = (
            f"unix_micros(session_window.end) - {self.gap_seconds} * 1000000L"
        )
        return counts_df.selectExpr(
            "user_id",
            "session_window.start AS session_start",
            f"timestamp_micros({last_play_micros}) AS last_play",
            "count AS listen_count",
        )


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed and open sessions for plays that arrived at most a week late."""
    return replay(
        SessionJob(*create_scratch_locations(spark)),
        read_table(spark, data_dir, "plays"),
    )


@dataclass(frozen=True)
class SlidingCountJob(StreamJob):
    """Counts plays per genre in sliding windows and upserts the windows affected by a batch.

    The catalog join runs per batch, so skew from a newly popular track is handled immediately.
    Partial counts are persisted by date, which keeps the windows exact for out-of-order deliveries.
    """

    songs: DataFrame
    length: str = "60 minutes"
    slide: str = "15 minutes"

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/genre_windows", "genre_window_key"
        )

    def writer(self) -> DataStreamWriter:
        return self.inbox.stream().writeStream.foreachBatch(self.add_batch)

    @cached_property
    def _genres(self) -> DataFrame:
        return materialize(get_track_genres(self.songs))

    def add_batch(self, plays: DataFrame, batch_id: int) -> None:
        on_time_df = filter_on_time_plays(plays).select("listen_time", "track_id")
        batch_counts_df = (
            join_dimensions(
                on_time_df, {"track_id": self._genres}, "inner", profile=plays
            )
            .groupBy(F.window("listen_time", self.length, self.slide), "track_genre")
            .agg(F.count("*").alias("listen_count"))
            .selectExpr("window.start AS window_start", "window.end AS window_end", "*")
            .withColumn("date", utc_date("window_start"))
            .drop("window")
        )
        _, stored_counts_df = store_batch_totals(
            batch_counts_df, batch_id, f"{self.folder}/window_counts"
        )
        totals_df = stored_counts_df.groupBy(
            "date", "window_start", "window_end", "track_genre"
        ).agg(F.sum("listen_count").alias("listen_count"))
        key = F.concat_ws("#", "track_genre", F.unix_seconds("window_start"))
        self.table.upsert(totals_df.withColumn(self.table.key, key))

    def read(self) -> DataFrame:
        return self.table.read().drop(self.table.key, "date")


def stream_sliding_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per genre in one-hour event-time windows that slide every 15 minutes."""
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    return replay(SlidingCountJob(*create_scratch_locations(spark), songs), plays)
