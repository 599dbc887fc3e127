"""Publish KPIs from raw plays, aggregating across sources so they don't overwrite each other."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.layout import OutputTables
from playtally.plans.kpi_outputs import (
    kpis_of_processed,
    reported,
    store_tables,
    with_keys,
)
from playtally.plans.processed import read_processed, write_processed
from playtally.plans.restore import restore_data_root
from playtally.plans.store_load import list_items, read_store, upsert_tables
from playtally.sources.landing import read_data_root
from playtally.storage.archive import archive_files, raw_files
from playtally.storage.keyed_table import LoadCounts
from playtally.storage.scratch import new_scratch_path


def publish_all_sources(
    spark: SparkSession,
    data_root: str,
    run_date: date | None = None,
    output_root: str | None = None,
) -> dict[str, LoadCounts]:
    """Validate, process, aggregate, load and archive, stopping at the first failed step.

    A play file with a missing column fails the run, since skipping it would silently undercount.
    Returns the number of upserted rows and null-key rows for each KPI.
    """
    outputs = OutputTables(output_root or data_root)
    input_files = raw_files(spark, data_root)
    with reported(*read_data_root(spark, data_root, skip_bad_files=False)) as inputs:
        write_processed(inputs, outputs.processed, run_date)
    tables = kpis_of_processed(read_processed(spark, outputs.processed))
    store_tables(tables, outputs.kpi)
    counts = upsert_tables(spark, with_keys(tables), outputs)
    archive_files(input_files, data_root)
    return counts


def all_sources_kpi_publish(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Publish a copy of the input tables as a single delivery and return the stored items."""
    root = new_scratch_path(spark, "publish")
    restore_data_root(*read_data_root(spark, data_dir, skip_bad_files=False), root)
    publish_all_sources(spark, root, run_date)
    return list_items(read_store(spark, OutputTables(root)))
