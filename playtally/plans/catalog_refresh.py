"""Apply a newer songs export to stored KPIs, recomputing only the affected dates.

The processed table cannot be rejoined because its plays are already fanned out by listing. The
clean plays and the exports it was built from are therefore stored alongside it.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.errors import InputError
from playtally.layout import OutputTables
from playtally.operators.enrichment import processed_rows
from playtally.operators.joins import join_dimensions
from playtally.operators.kpis import MEASURES_TABLE, measures_of_processed
from playtally.operators.values import distinct_values
from playtally.schemas import SONG_FIELDS, USER_FIELDS, to_ddl
from playtally.session import run_all
from playtally.sources.tables import Inputs, read_tables
from playtally.storage import parquet, paths, play_history
from playtally.storage.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Listing attributes that the KPIs depend on.
KPI_ATTRIBUTES = ("track_genre", "duration_ms")


def find_changed_tracks(old_songs: DataFrame, new_songs: DataFrame) -> DataFrame:
    """Return the tracks whose listings differ in genre, duration or count between two exports."""
    listing_cols = ("track_id", *KPI_ATTRIBUTES)
    old_signed, new_signed = (
        df.selectExpr(*listing_cols, f"{sign} AS sign")
        for df, sign in ((old_songs, -1), (new_songs, 1))
    )
    count_deltas = (
        old_signed.unionByName(new_signed)
        .groupBy(*listing_cols)
        .agg(F.sum("sign").alias("balance"))
    )
    return count_deltas.where("balance != 0").select("track_id").dropna().distinct()


def _compute_daily_measures(processed: DataFrame, refreshed: bool) -> DataFrame:
    measures = parquet.cluster_for_write(measures_of_processed(processed), "date")
    return measures.withColumn("refreshed", F.lit(refreshed))


def build_with_catalog(inputs: Inputs, outputs: OutputTables) -> DataFrame:
    """Write the inputs, the processed table and the daily measures; return the stored measures."""
    plays, users, songs = run_all(
        inputs.plays.sparkSession,
        lambda: play_history.write_history(inputs.plays, outputs.clean_plays),
        lambda: parquet.overwrite(
            inputs.users.select(*USER_FIELDS), outputs.reference("users")
        ),
        lambda: parquet.overwrite(
            inputs.songs.select(*SONG_FIELDS), outputs.reference("songs")
        ),
    )
    enriched_plays = processed_rows(Inputs(plays, users, songs))
    processed = parquet.overwrite(enriched_plays, outputs.processed, ["listen_date"])
    return parquet.overwrite(
        _compute_daily_measures(processed, False), outputs.kpi(MEASURES_TABLE), ["date"]
    )


def apply_catalog_update(data_root: str, songs: DataFrame) -> list[date]:
    """Apply a newer export to the output of ``build_with_catalog`` and return the dates replaced.

    The export is saved last, so a rerun finds the same dates after an interruption and none after
    a successful run. Dates without a changed track keep their previously stored titles.
    """
    spark = songs.sparkSession
    outputs = OutputTables(data_root)
    if not paths.exists(spark, outputs.kpi(MEASURES_TABLE)):
        raise InputError(f"no KPIs have been built under {data_root}")
    users, old_songs = (
        spark.read.schema(to_ddl(fields)).parquet(outputs.reference(name))
        for name, fields in (("users", USER_FIELDS), ("songs", SONG_FIELDS))
    )
    songs = materialize(songs.select(*SONG_FIELDS))
    changed_tracks = materialize(find_changed_tracks(old_songs, songs))
    if changed_tracks.isEmpty():
        return []
    track_dates = spark.read.schema("track_id string, date date").parquet(
        outputs.clean_plays
    )
    affected_dates = distinct_values(
        join_dimensions(track_dates, {"track_id": changed_tracks}, "left_semi"), "date"
    )
    plays = play_history.read_days(spark, outputs.clean_plays, affected_dates)
    enriched_plays = processed_rows(Inputs(plays, users, songs))
    parquet.replace_partitions(enriched_plays, outputs.processed, ["listen_date"])
    processed = parquet.read_partitions(
        spark, outputs.processed, enriched_plays.schema, "listen_date", affected_dates
    )
    parquet.replace_partitions(
        _compute_daily_measures(processed, True), outputs.kpi(MEASURES_TABLE), ["date"]
    )
    parquet.write_table(songs, outputs.reference("songs"))
    log.info("the new catalog changed %d days", len(affected_dates))
    return affected_dates


def catalog_update_refresh(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build the KPIs with the previous songs export, apply the latest and flag refreshed dates."""
    plays, users, exports = read_tables(
        spark, data_dir, "plays", "users", "song_exports"
    )
    outputs = OutputTables(output_root or new_scratch_path(spark, "catalog-refresh"))
    dates = [None, None, *distinct_values(exports, "export_date")]
    old_songs, new_songs = (
        exports.where(F.col("export_date") == day) for day in dates[-2:]
    )
    schema = build_with_catalog(Inputs(plays, users, old_songs), outputs).schema
    apply_catalog_update(outputs.root, new_songs)
    return parquet.read_with_schema(spark, outputs.kpi(MEASURES_TABLE), schema)
