"""Typed records and inferred schemas for the raw CSV feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.joins import union_all
from playtally.sources import csv_lines
from playtally.sources.tables import Inputs, read_table


def scan_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed records from user files whose header exactly matches the declared schema."""
    return csv_lines.parse_users(read_table(spark, data_dir, "users_csv"))


def scan_songs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed records from catalog files whose header exactly matches the declared schema."""
    return csv_lines.parse_songs(read_table(spark, data_dir, "songs_csv"))


def scan_plays_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed records from play files that contain the required columns, in any order."""
    plays, _ = csv_lines.parse_play_lines(read_table(spark, data_dir, "plays_csv"))
    return plays


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file of the three feeds, without sampling, to detect schema drift."""

    def infer_feed_schema(feed: str) -> DataFrame:
        inferred = csv_lines.infer_columns(read_table(spark, data_dir, f"{feed}_csv"))
        return inferred.select(F.lit(feed).alias("feed"), "*")

    return union_all(map(infer_feed_schema, Inputs._fields))
