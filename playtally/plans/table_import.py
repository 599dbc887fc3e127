"""Ingest delivered files into the table directory used by reports and models."""

from datetime import date

from pyspark.sql import SparkSession

from playtally.layout import OutputTables
from playtally.sources.landing import read_delivered, read_manifest
from playtally.sources.tables import table_path
from playtally.storage import parquet, paths, play_history
from playtally.storage.scratch import materialize


def import_delivery(
    spark: SparkSession, data_root: str, delivery_date: date, data_dir: str
) -> None:
    """Import the delivery in ``data_root`` into the tables; reimporting it replaces its rows.

    Raw plays are stored as delivered, including invalid rows, and clean plays are also stored by
    listen date. Every user and song export is retained. The users and songs tables are overwritten
    with this delivery's exports unless a later delivery has already been imported.
    """
    manifest = materialize(read_manifest(spark, data_root))
    plays, users, songs = read_delivered(spark, data_root, manifest).inputs
    partition = f"delivery_date={delivery_date}"
    for name, df in {"plays": plays, "landing_files": manifest}.items():
        path = f"{table_path(data_dir, name)}/{partition}"
        parquet.write_table(df.drop("delivery_date"), path)
    stored_plays = spark.read.parquet(f"{table_path(data_dir, 'plays')}/{partition}")
    play_history.add_to_history(
        stored_plays, delivery_date, OutputTables(data_dir).clean_plays
    )
    users, songs = (
        parquet.overwrite(
            df, f"{table_path(data_dir, name)}/export_date={delivery_date}"
        )
        for name, df in {"user_exports": users, "song_exports": songs}.items()
    )
    if partition == max(paths.list_dir(spark, table_path(data_dir, "plays"))):
        parquet.write_table(users, table_path(data_dir, "users"))
        parquet.write_table(songs, table_path(data_dir, "songs"))
