"""A failure recovery drill for the main job. Run it before using a new storage backend."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.layout import OutputTables
from playtally.operators.enrichment import get_processed_schema
from playtally.operators.kpis import GENRE_LISTEN_COUNT
from playtally.plans.daily_etl import run_daily_etl
from playtally.plans.restore import restore_data_root
from playtally.sources.landing import read_data_root
from playtally.storage.archive import archive_raw
from playtally.storage.parquet import read_with_schema
from playtally.storage.scratch import new_scratch_path


class InjectedFailure(Exception):
    """Raised to abort the drill's first attempt between two writes."""


def audit_outputs(spark: SparkSession, outputs: OutputTables) -> DataFrame:
    """Return processed row counts, KPI row counts and KPI play totals per source and date.

    ``listen_count`` equals ``processed_rows`` unless rows were lost or duplicated in either table.
    """
    processed_counts = (
        read_with_schema(spark, outputs.processed, get_processed_schema("source_no"))
        .groupBy("source_no", F.col("listen_date").alias("date"))
        .agg(F.count("*").alias("processed_rows"))
    )
    kpi_counts = (
        spark.read.parquet(outputs.kpi(GENRE_LISTEN_COUNT.name))
        .groupBy("source_no", "date")
        .agg(
            F.count("*").alias("kpi_rows"), F.sum("listen_count").alias("listen_count")
        )
    )
    return processed_counts.join(kpi_counts, ["source_no", "date"], "full").fillna(0)


def etl_restart_after_stop(
    spark: SparkSession, data_dir: str, stop_after: str = "processed_data"
) -> DataFrame:
    """Fail the main job after it writes ``stop_after``, restart it, rerun it and audit the output.

    By default it fails before any KPI table is written, so the audit passes only if restart works.
    The drill runs on a copy of the input, whose raw files are archived only after the last run.
    """
    root = new_scratch_path(spark, "restart-drill")
    restore_data_root(*read_data_root(spark, data_dir), root)

    def inject_failure(stored_path: str) -> None:
        if stored_path.endswith(stop_after):
            raise InjectedFailure(f"planned stop after {stop_after}")

    with suppress(InjectedFailure):
        run_daily_etl(spark, root, run_id="drill", on_stored=inject_failure)
        raise ValueError(f"the job stores no table {stop_after}")
    run_daily_etl(spark, root, run_id="drill")
    run_daily_etl(spark, root, run_id="drill")
    archive_raw(spark, root)
    return audit_outputs(spark, OutputTables(root))
