"""Build daily genre KPIs from raw CSV lines, tolerating malformed headers and values."""

import logging

from pyspark.sql import DataFrame, SparkSession

from playtally.layout import OutputTables
from playtally.operators.cleaning import is_valid_play
from playtally.operators.enrichment import processed_rows
from playtally.operators.kpis import MEASURES_TABLE, measures_of_processed
from playtally.sources import csv_lines
from playtally.sources.tables import Inputs, read_tables
from playtally.storage.parquet import overwrite
from playtally.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


def run_csv_etl(
    play_lines: DataFrame,
    user_lines: DataFrame,
    song_lines: DataFrame,
    outputs: OutputTables,
) -> DataFrame:
    """Write the processed table and the four daily genre measures; return the measures."""
    plays, _ = csv_lines.parse_play_lines(play_lines)
    if invalid_count := plays.where(~is_valid_play()).count():
        log.warning(
            "dropping %d plays without a usable listener, track or time", invalid_count
        )
    inputs = Inputs(
        plays, csv_lines.parse_users(user_lines), csv_lines.parse_songs(song_lines)
    )
    processed = overwrite(processed_rows(inputs), outputs.processed, ["listen_date"])
    return overwrite(measures_of_processed(processed), outputs.kpi(MEASURES_TABLE))


def csv_to_daily_kpis(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Compute daily genre KPIs from all files in the three raw CSV feeds."""
    raw_feeds = read_tables(spark, data_dir, "plays_csv", "users_csv", "songs_csv")
    return run_csv_etl(
        *raw_feeds, OutputTables(output_root or new_scratch_path(spark, "csv-etl"))
    )
