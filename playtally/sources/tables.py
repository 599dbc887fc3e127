"""Read ``<name>.parquet`` tables from a data directory using their declared schemas."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import schemas

TABLE_FIELDS = {
    "plays": schemas.RAW_PLAY_FIELDS,
    "users": schemas.USER_FIELDS,
    "songs": schemas.SONG_FIELDS,
    "user_exports": schemas.USER_EXPORT_FIELDS,
    "song_exports": schemas.SONG_EXPORT_FIELDS,
    "store_capacity": schemas.CAPACITY_FIELDS,
    "landing_files": schemas.MANIFEST_FIELDS,
    "plays_csv": schemas.LINE_FIELDS,
    "users_csv": schemas.LINE_FIELDS,
    "songs_csv": schemas.LINE_FIELDS,
}


class Inputs(NamedTuple):
    """Raw plays with the user and song dimension tables."""

    plays: DataFrame
    users: DataFrame
    songs: DataFrame

    def with_plays(self, plays: DataFrame) -> "Inputs":
        return self._replace(plays=plays)

    def where(self, condition: Column) -> "Inputs":
        """Return a copy with the plays filtered by ``condition``."""
        return self.with_plays(self.plays.where(condition))

    def latest_delivery(self) -> date | None:
        return self.plays.agg(F.max("delivery_date")).first()[0]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(TABLE_FIELDS[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(*read_tables(spark, data_dir, *Inputs._fields))
