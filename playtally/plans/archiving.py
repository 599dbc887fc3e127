"""Archive the raw files of multiple deliveries and build an inventory of the moved files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.layout import ARCHIVE_FOLDER, RAW_FOLDER
from playtally.operators.gates import source_of_file
from playtally.plans.restore import restore_deliveries
from playtally.sources.landing import CSV_OPTIONS, delivered_file, delivery_folders
from playtally.sources.tables import read_tables
from playtally.storage import objects, paths
from playtally.storage.archive import archive_raw
from playtally.storage.scratch import new_scratch_path


def build_archive_inventory(moved_files: DataFrame, landing_root: str) -> DataFrame:
    """List every moved file with the number of play rows read from its archived location."""
    files = (
        moved_files.select(*delivered_file())
        .distinct()
        .withColumn(
            "archived_path", F.regexp_replace("path", f"^{RAW_FOLDER}", ARCHIVE_FOLDER)
        )
        .withColumn("file", F.concat_ws("/", "delivery_date", "archived_path"))
    )
    # Safe to collect: there are at most three play files per delivery.
    play_files = files.where(source_of_file().isNotNull()).select("file").collect()
    play_paths = [paths.escape_glob(f"{landing_root}/{row.file}") for row in play_files]
    relative_path = F.substring_index(objects.whole_file(F.col("file_path")), "/", -4)
    row_counts = (
        moved_files.sparkSession.read.schema("first_field string")
        .options(**CSV_OPTIONS)
        .csv(play_paths)
        .groupBy("_metadata.file_path")
        .count()
        .groupBy(relative_path.alias("file"))
        .agg(F.sum("count").alias("play_rows"))
    )
    return files.join(row_counts, "file", "left").drop("file").fillna({"play_rows": 0})


def archive_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore recorded deliveries as files, archive their raw files and return the inventory."""
    landing_root = new_scratch_path(spark, "landing")
    restore_deliveries(
        *read_tables(spark, data_dir, "landing_files", "plays"), landing_root
    )
    return build_archive_inventory(
        archive_raw(spark, landing_root, delivery_folders(spark, landing_root)),
        landing_root,
    )
