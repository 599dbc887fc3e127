"""Streaming data quality checks for null values and unknown tracks in incoming plays."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtally.operators.cleaning import parse_plays
from playtally.operators.dimensions import aggregate_song_listings
from playtally.operators.joins import join_dimensions
from playtally.sources.tables import read_tables
from playtally.storage.keyed_table import KeyedTable
from playtally.storage.scratch import materialize
from playtally.streaming.base import (
    StreamJob,
    store_batch_totals,
    replay,
    create_scratch_locations,
)

COUNT_CONDITIONS = {
    "row_count": "true",
    "null_user_ids": "user_id IS NULL",
    "null_track_ids": "track_id IS NULL",
    "null_listen_times": "listen_time IS NULL",
    "unknown_tracks": "track_id IS NOT NULL AND listings IS NULL",
}


@dataclass(frozen=True)
class QualityJob(StreamJob):
    """Upserts data quality counts for every delivery and source affected by a batch.

    The catalog join runs per batch, so skew from a newly popular track is handled immediately.
    """

    songs: DataFrame

    @property
    def table(self) -> KeyedTable:
        path = f"{self.folder}/play_quality"
        return KeyedTable(self.spark, path, "delivery_source_key", day="delivery_date")

    def writer(self) -> DataStreamWriter:
        return self.inbox.stream().writeStream.foreachBatch(self.add_batch)

    @cached_property
    def _catalog(self) -> DataFrame:
        return materialize(aggregate_song_listings(self.songs).drop("listed_seconds"))

    def add_batch(self, plays: DataFrame, batch_id: int) -> None:
        batch_counts_df = (
            join_dimensions(
                parse_plays(plays), {"track_id": self._catalog}, profile=plays
            )
            .groupBy("delivery_date", "source_no")
            .agg(
                *(
                    F.expr(f"count_if({condition}) AS {name}")
                    for name, condition in COUNT_CONDITIONS.items()
                )
            )
        )
        _, stored_counts_df = store_batch_totals(
            batch_counts_df, batch_id, f"{self.folder}/batch_counts", "delivery_date"
        )
        self.table.upsert(
            stored_counts_df.groupBy("delivery_date", "source_no")
            .agg(*(F.sum(name).alias(name) for name in COUNT_CONDITIONS))
            .withColumn(
                "warning",
                F.expr("null_user_ids + null_track_ids + null_listen_times > 0"),
            )
            .withColumn(self.table.key, F.concat_ws("#", "delivery_date", "source_no"))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop(self.table.key)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null required values and unknown tracks per delivery and source as plays arrive."""
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    return replay(QualityJob(*create_scratch_locations(spark), songs), plays)
