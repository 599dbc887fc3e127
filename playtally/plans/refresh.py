"""Refresh daily genre KPIs incrementally, recomputing only the dates affected by each delivery.

The processed table is partitioned by ``listen_date``, then by the ``load`` that ingested the rows.
Adding a delivery therefore leaves other rows untouched, and reloading it replaces only its own.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.layout import OutputTables
from playtally.operators.enrichment import (
    with_partition_column,
    processed_rows,
    get_processed_schema,
)
from playtally.operators.kpis import MEASURES_TABLE, Kpi, measures_of_processed
from playtally.operators.values import distinct_values
from playtally.plans.kpi_outputs import kpis_of_processed, with_keys
from playtally.plans.store_load import list_items, read_store, get_store_table
from playtally.session import run_concurrently
from playtally.sources.tables import Inputs, read_inputs
from playtally.storage import parquet, paths
from playtally.storage.play_history import replace_load
from playtally.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

LOAD_PARTITIONS = ("listen_date", "load")


def _history_marker_path(outputs: OutputTables) -> str:
    return f"{outputs.processed}/_HISTORY_THROUGH"


def _compute_daily_measures(
    processed: DataFrame, delivery_date: date | None
) -> DataFrame:
    """Compute daily measures, tagged with the delivery that triggered the refresh, if any."""
    measures = parquet.cluster_for_write(measures_of_processed(processed), "date")
    return measures.withColumn("refreshed_by", F.lit(delivery_date).cast("date"))


def build_history(inputs: Inputs, outputs: OutputTables) -> DataFrame:
    """Rebuild the processed and measures tables from ``inputs`` and return the stored KPIs."""
    df = processed_rows(
        with_partition_column(inputs, "load", "history"), arrange_by=LOAD_PARTITIONS
    )
    processed = parquet.overwrite(df, outputs.processed, LOAD_PARTITIONS)
    if high_watermark := inputs.latest_delivery():
        paths.publish_text(
            df.sparkSession, _history_marker_path(outputs), str(high_watermark)
        )
    return parquet.overwrite(
        _compute_daily_measures(processed, None), outputs.kpi(MEASURES_TABLE), ["date"]
    )


def add_delivery(
    inputs: Inputs, delivery_date: date, outputs: OutputTables
) -> list[date]:
    """Load one delivery's plays and return the recomputed dates.

    Plays with a null ``delivery_date``, as read from a single data root, are assigned to this
    delivery. On a reload, dates present only in the previous version are also recomputed.
    """
    spark = inputs.plays.sparkSession
    marker_path = _history_marker_path(outputs)
    if paths.exists(spark, marker_path) and str(delivery_date) <= paths.read_text(
        spark, marker_path
    ):
        log.warning(
            "not adding %s, which the history covers; rebuild that to change it",
            delivery_date,
        )
        return []
    in_delivery = F.col("delivery_date").isNull() | (
        F.col("delivery_date") == delivery_date
    )
    plays = inputs.plays.where(in_delivery).withColumn(
        "delivery_date", F.lit(delivery_date)
    )
    load_inputs = with_partition_column(
        inputs.with_plays(plays), "load", str(delivery_date)
    )
    df = processed_rows(load_inputs, arrange_by=LOAD_PARTITIONS)
    dates = replace_load(df, outputs.processed, "listen_date", str(delivery_date))
    affected_df = parquet.read_partitions(
        spark, outputs.processed, df.schema, "listen_date", dates
    )
    measures = _compute_daily_measures(affected_df, delivery_date)
    parquet.rebuild_partitions(measures, outputs.kpi(MEASURES_TABLE), "date", dates)
    log.info("delivery %s: recomputed %d days", delivery_date, len(dates))
    return dates


def refresh_store(
    spark: SparkSession, outputs: OutputTables, dates: Collection[date]
) -> None:
    """Recompute ``dates`` in all six keyed tables from all processed plays on those dates.

    Each date is fully replaced, so a song displaced from a chart by late-arriving plays is deleted.
    """
    schema = get_processed_schema()
    processed = parquet.read_partitions(
        spark, outputs.processed, schema, "listen_date", dates
    )
    tables = with_keys(kpis_of_processed(processed))

    def refresh_table(kpi: Kpi) -> None:
        get_store_table(spark, outputs, kpi).replace_days(
            tables[kpi], dates, kpi.preference()
        )

    run_concurrently(spark, refresh_table, tables)


def late_play_kpi_refresh(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Build KPIs from earlier deliveries, add the latest, and flag the dates it ``refreshed``."""
    inputs = read_inputs(spark, data_dir)
    outputs = OutputTables(output_root or new_scratch_path(spark, "refresh"))
    latest_delivery = inputs.latest_delivery() or date.max
    schema = build_history(
        inputs.where(F.col("delivery_date") < latest_delivery), outputs
    ).schema
    add_delivery(inputs, latest_delivery, outputs)
    measures = parquet.read_with_schema(spark, outputs.kpi(MEASURES_TABLE), schema)
    return measures.withColumn("refreshed", F.isnotnull("refreshed_by")).drop(
        "refreshed_by"
    )


def late_play_store_refresh(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Backfill the store from earlier deliveries, add the latest, and return all six tables' items.

    The result matches a full rebuild, although only the affected dates are recomputed.
    """
    inputs = read_inputs(spark, data_dir)
    outputs = OutputTables(output_root or new_scratch_path(spark, "refresh"))
    latest_delivery = inputs.latest_delivery() or date.max
    history = build_history(
        inputs.where(F.col("delivery_date") < latest_delivery), outputs
    )
    refresh_store(spark, outputs, distinct_values(history, "date"))
    refresh_store(spark, outputs, add_delivery(inputs, latest_delivery, outputs))
    return list_items(read_store(spark, outputs))
