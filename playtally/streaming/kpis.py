"""Streaming jobs that maintain exact daily KPIs in keyed tables, no matter how late plays arrive.

Distinct counts and charts cannot be updated incrementally from their stored values. Each batch
therefore persists daily partial aggregates per listener or song, and the affected dates are
recomputed from all their partial aggregates. Past dates are only reprocessed when they get late data.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtally.functions.keys import item_key
from playtally.operators import kpis, tallies
from playtally.session import run_concurrently
from playtally.sources.tables import read_inputs
from playtally.storage.keyed_table import KeyedTable
from playtally.streaming.base import (
    StreamJob,
    store_batch_totals,
    replay,
    create_scratch_locations,
)


@dataclass(frozen=True)
class GenreKpiJob(StreamJob):
    """Upserts the four measures for every genre and date affected by a batch."""

    users: DataFrame
    songs: DataFrame

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{kpis.MEASURES_TABLE}", "genre_date_key"
        )

    def writer(self) -> DataStreamWriter:
        return self.inbox.stream().writeStream.foreachBatch(self.add_batch)

    @cached_property
    def _weights(self) -> tallies.Weights:
        return tallies.Weights.of(self.users, self.songs, "track_genre").stored()

    def add_batch(self, plays: DataFrame, batch_id: int) -> None:
        batch_totals_df = self._weights.listener_totals(plays)
        _, stored_totals_df = store_batch_totals(
            batch_totals_df, batch_id, f"{self.folder}/listener_totals"
        )
        measures_df = kpis.compute_genre_measures(
            tallies.merge_listener_totals(stored_totals_df)
        )
        self.table.upsert(
            measures_df.select(item_key(self.table.key).alias(self.table.key), "*")
        )

    def read(self) -> DataFrame:
        return self.table.read()


def stream_genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed daily genre measures, updated incrementally from the play stream."""
    plays, users, songs = read_inputs(spark, data_dir)
    return replay(GenreKpiJob(*create_scratch_locations(spark), users, songs), plays)


@dataclass(frozen=True)
class ChartJob(StreamJob):
    """Overwrites the charts for the dates in a batch, removing entries that no longer rank."""

    users: DataFrame
    songs: DataFrame

    def table(self, kpi: kpis.Kpi) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{kpi.name}", kpi.key)

    def writer(self) -> DataStreamWriter:
        return self.inbox.stream().writeStream.foreachBatch(self.add_batch)

    @cached_property
    def _weights(self) -> tallies.Weights:
        return tallies.Weights.of(
            self.users, self.songs, "track_genre", "track_name"
        ).stored()

    def add_batch(self, plays: DataFrame, batch_id: int) -> None:
        batch_totals_df = self._weights.song_totals(plays)
        batch_dates, stored_totals_df = store_batch_totals(
            batch_totals_df, batch_id, f"{self.folder}/song_totals"
        )
        total_listens = F.sum("song_listen_count")
        group_keys = ["date", "track_genre"]
        genre_counts_df = stored_totals_df.groupBy(*group_keys).agg(
            total_listens.alias("listen_count")
        )
        song_counts_df = stored_totals_df.groupBy(
            *group_keys, "track_id", "track_name"
        ).agg(total_listens.alias("song_listen_count"))
        charts = {
            kpis.TOP_GENRES: kpis.build_genre_chart(genre_counts_df),
            kpis.TOP_SONGS: kpis.song_chart(song_counts_df),
        }

        def write_chart(kpi: kpis.Kpi) -> None:
            self.table(kpi).replace_days(
                kpi.keyed(charts[kpi]), batch_dates, kpi.preference()
            )

        run_concurrently(self.spark, write_chart, charts)

    def read(self) -> DataFrame:
        charts = {
            kpi: self.table(kpi).read() for kpi in (kpis.TOP_GENRES, kpis.TOP_SONGS)
        }
        return kpis.union_kpi_tables(charts).selectExpr(
            "kpi",
            "item_key",
            "date",
            "track_genre",
            "bigint(value) AS listen_count",
            "rank",
        )


def stream_top_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily genre and song charts, updated incrementally from the play stream."""
    plays, users, songs = read_inputs(spark, data_dir)
    return replay(ChartJob(*create_scratch_locations(spark), users, songs), plays)
