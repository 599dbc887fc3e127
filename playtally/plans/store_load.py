"""Loader job that upserts keyed KPI exports into the store with last-write-wins semantics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.errors import LoadError
from playtally.layout import SOURCES, OutputTables
from playtally.operators.kpis import (
    GENRE_LISTEN_COUNT,
    KPIS,
    Kpi,
    KpiTables,
    union_kpi_tables,
)
from playtally.operators.values import distinct_values
from playtally.plans.kpi_outputs import (
    Partitions,
    kpis_of_inputs,
    read_exports,
    store_tables,
    with_keys,
)
from playtally.session import run_concurrently
from playtally.sources.tables import read_inputs
from playtally.storage.keyed_table import KeyedTable, LoadCounts
from playtally.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

ITEM_VALUE_COLUMNS = ("date", "track_genre", "value", "rank")


def get_store_table(spark: SparkSession, outputs: OutputTables, kpi: Kpi) -> KeyedTable:
    return KeyedTable(spark, outputs.store(kpi.name), kpi.key)


def read_store(spark: SparkSession, outputs: OutputTables) -> KpiTables:
    return {kpi: get_store_table(spark, outputs, kpi).read() for kpi in KPIS}


def list_items(tables: KpiTables, *group_cols: str) -> DataFrame:
    """Union all KPI tables and return each item's key, date, genre, value and rank."""
    return union_kpi_tables(tables, group_cols).select(
        "kpi", "item_key", *group_cols, *ITEM_VALUE_COLUMNS
    )


def upsert_tables(
    spark: SparkSession, exports: KpiTables, outputs: OutputTables
) -> dict[str, LoadCounts]:
    """Upsert each keyed export into its store table. Raise ``LoadError`` if any table fails."""

    def load_kpi(kpi: Kpi) -> tuple[str, LoadCounts]:
        try:
            table = get_store_table(spark, outputs, kpi)
            counts = table.upsert(exports[kpi], kpi.preference(), cache=False)
        except Exception as error:
            raise LoadError(f"could not load {kpi.name}") from error
        log.info("%s: put %d rows, %d had no key", kpi.name, *counts)
        return kpi.name, counts

    return dict(run_concurrently(spark, load_kpi, exports))


def load_source(
    spark: SparkSession,
    data_root: str,
    source_no: int,
    delivery_date: date | None = None,
) -> dict[str, LoadCounts]:
    """Upsert one source's exports under ``data_root`` into the store under the same root."""
    outputs = OutputTables(data_root)
    return upsert_tables(
        spark, read_exports(spark, outputs, [source_no], delivery_date), outputs
    )


def kpi_store_load(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export each source's KPIs, load the sources in ascending order and return the stored items.

    Keys do not include the source, so the last source loaded wins on a key collision.
    """
    outputs = OutputTables(output_root or new_scratch_path(spark, "store-load"))
    tables = kpis_of_inputs(read_inputs(spark, data_dir), ["source_no"])
    sources = distinct_values(tables[GENRE_LISTEN_COUNT], "source_no") or SOURCES
    store_tables(with_keys(tables), outputs.export, Partitions("source_no", sources))
    for source_no in sources:
        load_source(spark, outputs.root, source_no)
    return list_items(read_store(spark, outputs), "source_no")
