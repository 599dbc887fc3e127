"""Cleaned play history, partitioned by play date so that rebuilds read only the affected days."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.functions.parsing import with_pushdown_barrier
from playtally.operators.cleaning import clean_plays
from playtally.schemas import PLAY_FIELDS, RAW_PLAY_FIELDS, to_ddl
from playtally.session import SMALL_SPLIT_SETTINGS, default_settings
from playtally.storage import parquet, paths


def _history_schema() -> StructType:
    return StructType.fromDDL(
        to_ddl({**RAW_PLAY_FIELDS, **PLAY_FIELDS, "date": "date"})
    )


def _cluster_by_date(plays: DataFrame, load_id: str) -> DataFrame:
    return parquet.cluster_for_write(clean_plays(plays), "date").withColumn(
        "load", F.lit(load_id)
    )


def write_history(plays: DataFrame, path: str) -> DataFrame:
    """Overwrite the history table with the cleaned ``plays`` and read it back.

    Avoids a shuffle: each input split is sorted locally and produces one file per day.
    """
    # Spark optimizes a plain literal out of the sort order, which forces a second sort on write.
    cleaned = clean_plays(plays).withColumn(
        "load", with_pushdown_barrier(F.lit("history"))
    )
    sorted_plays = cleaned.sortWithinPartitions("date", "load", "track_id")
    with default_settings(plays.sparkSession, SMALL_SPLIT_SETTINGS):
        parquet.write_table(sorted_plays, path, ["date", "load"])
    return parquet.read_with_schema(plays.sparkSession, path, _history_schema())


def add_to_history(plays: DataFrame, delivery_date: date, path: str) -> None:
    """Add a delivery's cleaned plays, replacing any previous load of that delivery."""
    dated_plays = plays.withColumn("delivery_date", F.lit(delivery_date))
    replace_load(
        _cluster_by_date(dated_plays, str(delivery_date)),
        path,
        "date",
        str(delivery_date),
    )


def read_days(spark: SparkSession, path: str, days: Iterable[date]) -> DataFrame:
    return parquet.read_partitions(spark, path, _history_schema(), "date", days)


def replace_load(df: DataFrame, path: str, day_column: str, load_id: str) -> list[date]:
    """Replace all rows of one load with ``df`` in a table partitioned by day and ``load``.

    Returns the days covered by either the new or the previous version of the load.
    """
    spark = df.sparkSession
    partition_by = [day_column, "load"]
    existing_dirs = paths.glob_paths(spark, path, f"{day_column}=*/load={load_id}")
    existing_by_day = {
        date.fromisoformat(folder.split("/")[0].split("=")[1]): folder
        for folder in existing_dirs
    }
    written_days = parquet.replace_and_list_partitions(df, path, partition_by)
    empty_df = parquet.empty_table(spark, df.drop(*partition_by).schema)
    for day in existing_by_day.keys() - set(written_days):
        parquet.write_table(empty_df, f"{path}/{existing_by_day[day]}")
    return sorted({*written_days, *existing_by_day})
