"""Data quality reports on the completeness and validity of deliveries."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators import gates, profiles
from playtally.operators.cleaning import is_valid_play, parse_plays, get_rejected_plays
from playtally.sources.tables import read_inputs, read_table, read_tables
from playtally.storage.parquet import cluster_for_write, overwrite
from playtally.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Catalog columns that are delivered as strings but should contain numeric values.
NUMERIC_TEXT_COLUMNS = (
    "popularity",
    "duration_ms",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "liveness",
    "valence",
)


def file_presence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which of the five required files are present in each delivery."""
    return gates.file_presence(read_table(spark, data_dir, "landing_files"))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file's header for missing required columns."""
    return gates.header_conformity(read_table(spark, data_dir, "landing_files"))


def validate_play_files(manifest: DataFrame, plays: DataFrame) -> DataFrame:
    """Return each play file's status (processed or skipped) and delivered and retained row counts.

    A file is skipped with a warning if its header is missing a required column.
    """
    files = gates.header_conformity(manifest).withColumn(
        "source_no", gates.source_of_file()
    )
    files = files.dropna(subset="source_no")
    for file in files.where("NOT passed").toLocalIterator():
        missing_cols = file.missing_columns.replace(",", ", ")
        log.warning(
            "skipping %s of %s: no %s", file.path, file.delivery_date, missing_cols
        )
    counts = (
        parse_plays(plays)
        .groupBy("delivery_date", "source_no")
        .agg(
            F.count("*").alias("delivered"), F.count_if(is_valid_play()).alias("clean")
        )
    )
    return files.join(counts, ["delivery_date", "source_no"], "left").selectExpr(
        "delivery_date",
        "source_no",
        "if(passed, 'processed', 'skipped') AS status",
        "coalesce(delivered, 0) AS delivered_rows",
        "if(passed, coalesce(clean, 0), 0) AS kept_rows",
    )


def skip_bad_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows retained per play file when only files with invalid headers are skipped."""
    return validate_play_files(*read_tables(spark, data_dir, "landing_files", "plays"))


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the users export, the songs export and each play source, as control totals."""
    return profiles.row_counts(read_inputs(spark, data_dir))


def play_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and unparseable values in the required play columns, per source."""
    return profiles.profile_nulls(read_table(spark, data_dir, "plays"))


def rejected_plays(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Write rejected plays to a quarantine table partitioned by reason, and return them."""
    rejected = cluster_for_write(
        get_rejected_plays(read_table(spark, data_dir, "plays")), "reason"
    )
    return overwrite(
        rejected, quarantine_path or new_scratch_path(spark, "quarantine"), ["reason"]
    )


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user and track ids in the dimension tables, which cause join fan-out."""
    users, songs = read_tables(spark, data_dir, "users", "songs")
    user_duplicates = profiles.find_duplicate_keys(users, "user_id")
    song_duplicates = profiles.find_duplicate_keys(songs.drop("id"), "track_id")
    return user_duplicates.selectExpr("'users' AS table_name", "*").unionByName(
        song_duplicates.selectExpr("'songs' AS table_name", "*")
    )


def play_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered play counts with dropped rows, unmatched rows and join fan-out."""
    return profiles.reconcile_row_counts(read_inputs(spark, data_dir))


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user and track ids that appear in plays but are missing from their dimension export."""
    return profiles.find_unmatched_ids(read_inputs(spark, data_dir))


def song_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how many values in the catalog's numeric string columns parse as numbers."""
    return profiles.profile_numeric_columns(
        read_table(spark, data_dir, "songs"), NUMERIC_TEXT_COLUMNS
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile delivery delays and resent plays per source, to show when daily KPIs are final."""
    return profiles.profile_delivery_delays(read_table(spark, data_dir, "plays"))
