"""Load keyed KPI exports into an external key-value store with rate limiting."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators.kpis import KPIS, Kpi, KpiTables
from playtally.operators.ranking import first_per_group
from playtally.plans.kpi_outputs import kpis_of_inputs, with_keys
from playtally.plans.store_load import list_items
from playtally.session import run_concurrently
from playtally.sources.tables import read_inputs, read_table, table_path
from playtally.storage import paths, remote
from playtally.storage.clients import ObjectStoreClient
from playtally.storage.keyed_table import LoadCounts
from playtally.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


def load_remote(
    spark: SparkSession,
    exports: KpiTables,
    client_factory: remote.ClientFactory,
    capacity_fraction: float = 1.0,
) -> dict[str, LoadCounts]:
    """Write each keyed export to its remote table within ``capacity_fraction`` of its capacity."""

    def load_kpi(kpi: Kpi) -> tuple[str, LoadCounts]:
        df = exports[kpi]
        order_by = [*kpi.preference(), F.asc(kpi.key)]
        items = first_per_group(df.dropna(subset=kpi.key), [kpi.key], order_by)
        sent_count = remote.put_items(
            items, kpi.name, kpi.key, client_factory, capacity_fraction
        )
        counts = LoadCounts(sent_count, df.where(F.isnull(kpi.key)).count())
        log.info("%s: sent %d items, %d rows had no key", kpi.name, *counts)
        return kpi.name, counts

    return dict(run_concurrently(spark, load_kpi, exports))


def _capacities(spark: SparkSession, data_dir: str) -> dict[str, int]:
    if not paths.exists(spark, table_path(data_dir, "store_capacity")):
        return {}
    is_known_kpi = F.col("kpi").isin([kpi.name for kpi in KPIS])
    return dict(
        read_table(spark, data_dir, "store_capacity")
        .where(is_known_kpi)
        .distinct()
        .collect()
    )


def remote_store_paced_load(
    spark: SparkSession,
    data_dir: str,
    client_factory: remote.ClientFactory | None = None,
    capacity_fraction: float = 1.0,
) -> DataFrame:
    """Write the keyed KPIs for all sources to an external store and read the items back.

    If ``client_factory`` is omitted, use an object store in a new shared directory, with each
    KPI's rate limit (items per second) taken from the ``store_capacity`` table.
    """
    if client_factory is None:
        bucket = paths.qualify_path(spark, new_scratch_path(spark, "object-store"))
        client_factory = partial(
            ObjectStoreClient, bucket, capacities=_capacities(spark, data_dir)
        )
    exports = with_keys(kpis_of_inputs(read_inputs(spark, data_dir)))
    load_remote(spark, exports, client_factory, capacity_fraction)
    fetched_tables = {}
    for kpi, df in exports.items():
        keys = df.select(kpi.key).dropna().distinct()
        fetched_tables[kpi] = remote.get_items(
            keys, kpi.name, client_factory, df.schema
        )
    return list_items(fetched_tables)
