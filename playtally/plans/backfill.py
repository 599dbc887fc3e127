"""Backfill a date range in the stored genre ranking to include late-arriving plays."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.cleaning import clean_plays, is_on_time
from playtally.operators.kpis import rank_genres
from playtally.operators.tallies import genre_totals
from playtally.sources.tables import Inputs, read_inputs
from playtally.storage import parquet, play_history
from playtally.storage.scratch import new_scratch_path


def _build_ranking(inputs: Inputs, backfilled: bool) -> DataFrame:
    ranking = parquet.cluster_for_write(rank_genres(genre_totals(inputs)), "date")
    return ranking.withColumn("backfilled", F.lit(backfilled))


def build_on_time_ranking(inputs: Inputs, table: str) -> DataFrame:
    """Write the date-partitioned ranking using only plays delivered by the day after each date."""
    on_time_plays = clean_plays(inputs.plays).where(is_on_time())
    ranking = _build_ranking(inputs.with_plays(on_time_plays), backfilled=False)
    return parquet.overwrite(ranking, table, ["date"])


def backfill(
    history_path: str,
    users: DataFrame,
    songs: DataFrame,
    table: str,
    first: date,
    last: date,
) -> None:
    """Overwrite the date partitions from ``first`` to ``last`` inclusive, leaving others unchanged.

    ``history_path`` is a date-partitioned table of clean plays. Only partitions in range are read.
    """
    if first > last:
        raise ValueError(f"the first date, {first}, lies after the last, {last}")
    days = [first + timedelta(days=offset) for offset in range((last - first).days + 1)]
    plays_in_range = play_history.read_days(users.sparkSession, history_path, days)
    ranking = _build_ranking(Inputs(plays_in_range, users, songs), backfilled=True)
    existing_days = parquet.find_existing_partitions(
        ranking.sparkSession, table, "date", days
    )
    parquet.rebuild_partitions(ranking, table, "date", existing_days)


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 6, 1),
    last: date = date(2024, 6, 30),
    table: str | None = None,
) -> DataFrame:
    """Write the ranking of on-time plays, backfill a date range and return the table."""
    inputs = read_inputs(spark, data_dir)
    table = table or new_scratch_path(spark, "ranking")
    history_path = new_scratch_path(spark, "clean-plays")
    stored_plays = play_history.write_history(inputs.plays, history_path)
    schema = build_on_time_ranking(inputs.with_plays(stored_plays), table).schema
    backfill(history_path, inputs.users, inputs.songs, table, first, last)
    return parquet.read_with_schema(spark, table, schema)
