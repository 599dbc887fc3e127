"""Update a single keyed table with batched upserts or a merge that also deletes stale rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators import tallies
from playtally.operators.cleaning import load_order
from playtally.operators.kpis import GENRE_LISTEN_COUNT, TOP_SONGS, song_chart
from playtally.operators.values import split_into_chunks, distinct_values
from playtally.session import SMALL_SPLIT_SETTINGS, default_settings
from playtally.sources.tables import Inputs, read_inputs
from playtally.storage.keyed_table import KeyedTable
from playtally.storage.scratch import materialize, new_scratch_path


def apply_loads(loads: DataFrame, table: KeyedTable, num_batches: int) -> None:
    """Upsert loads in ``num_batches`` batches, ordered by ``delivery_date``, then ``source_no``.

    The latest load wins within a batch, so the result does not depend on the number of batches.
    """
    sequenced_loads = loads.withColumn("load", load_order())
    latest_first = [F.desc("delivery_date"), F.desc("source_no")]
    batches = split_into_chunks(distinct_values(sequenced_loads, "load"), num_batches)
    for batch in batches:
        batch_df = sequenced_loads.where(F.col("load").between(batch[0], batch[-1]))
        table.upsert(batch_df.drop("load"), latest_first)
    if not batches:
        table.upsert(loads)


def upsert_last_wins(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert genre counts for every delivery and source into one table; return its final state."""
    load_cols = ["delivery_date", "source_no"]
    key_col = GENRE_LISTEN_COUNT.key
    totals = GENRE_LISTEN_COUNT.keyed(
        tallies.genre_totals(read_inputs(spark, data_dir), load_cols)
    )
    loads = materialize(
        totals.select(key_col, "date", "track_genre", "listen_count", *load_cols)
    )
    table = KeyedTable(spark, new_scratch_path(spark, "genre-counts"), key_col)
    apply_loads(loads, table, num_batches)
    return table.read()


def sync_song_chart(inputs: Inputs, table: KeyedTable) -> DataFrame:
    """Sync the stored song chart with the one computed from ``inputs`` and return the changes.

    Upserts alone would leave stale rows for songs that have dropped out of the chart.
    """
    chart = TOP_SONGS.keyed(song_chart(tallies.song_totals(inputs)))
    with default_settings(table.spark, SMALL_SPLIT_SETTINGS):
        changes = table.sync(chart, TOP_SONGS.preference())
    return changes.selectExpr(
        TOP_SONGS.key,
        "action",
        "old.song_listen_count AS old_count",
        "old.song_rank AS old_rank",
        "new.song_listen_count AS new_count",
        "new.song_rank AS new_rank",
    )


def top_songs_store_sync(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Store the song chart as of ``lookback_days`` ago, merge the latest and return the changes."""
    inputs = read_inputs(spark, data_dir)
    cutoff_date = (inputs.latest_delivery() or date.max) - timedelta(days=lookback_days)
    table = KeyedTable(spark, new_scratch_path(spark, "song-chart"), TOP_SONGS.key)
    sync_song_chart(inputs.where(F.col("delivery_date") <= cutoff_date), table)
    return sync_song_chart(inputs, table)
