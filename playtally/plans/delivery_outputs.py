"""Write the thirteen tables for multiple deliveries in one pass, all-or-nothing per delivery."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.layout import OutputTables
from playtally.operators.enrichment import (
    processed_rows,
    get_processed_schema,
    assign_export_versions,
)
from playtally.operators.joins import VERSION_COLUMNS
from playtally.operators.kpis import GENRE_LISTEN_COUNT, KPIS
from playtally.operators.values import distinct_values
from playtally.plans.kpi_outputs import (
    Partitions,
    kpis_of_processed,
    store_tables,
    with_keys,
)
from playtally.session import default_settings
from playtally.sources.tables import Inputs, read_tables
from playtally.storage import parquet, paths
from playtally.storage.scratch import new_scratch_path
from playtally.storage.staging import Staging

PROCESSED_PARTITIONS = ("delivery_date", "listen_date")
# Late plays produce many small files, so per-file overhead dominates. Limit AQE coalescing to keep
# the writes parallel.
MANY_FILES_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


def write_deliveries(
    inputs: Inputs, outputs: OutputTables, delivery_dates: Sequence[date]
) -> dict[date, dict]:
    """Overwrite the ``delivery_dates`` partitions in all tables and return row counts per delivery.

    All thirteen tables are staged before any data is published or any previous version is removed.
    """
    spark = inputs.plays.sparkSession
    partitions = Partitions("delivery_date", delivery_dates)
    with Staging(spark, outputs.root) as staging:
        staged = OutputTables(staging.folder)
        enriched_plays = processed_rows(inputs, arrange_by=PROCESSED_PARTITIONS)
        with default_settings(spark, MANY_FILES_SETTINGS):
            processed = parquet.overwrite(
                enriched_plays, staged.processed, PROCESSED_PARTITIONS
            )
        kpi_tables = kpis_of_processed(processed, ["delivery_date", "source_no"])
        store_tables(kpi_tables, staged.kpi, partitions)
        store_tables(with_keys(kpi_tables), staged.export, partitions)
        row_counts = (
            kpi_tables[GENRE_LISTEN_COUNT]
            .groupBy("delivery_date")
            .agg(
                F.sum("listen_count").alias("processed_rows"),
                F.count("*").alias("kpi_rows"),
            )
        )
        counts_by_delivery = {
            row.delivery_date: row.asDict() for row in row_counts.collect()
        }
        for day in delivery_dates:
            paths.make_dirs(spark, f"{staged.processed}/delivery_date={day}")
        kpi_names = [kpi.name for kpi in KPIS]
        table_dirs = [
            staged.processed,
            *map(staged.kpi, kpi_names),
            *map(staged.export, kpi_names),
        ]
        staging.publish(
            f"{table_dir}/delivery_date={day}"
            for day in delivery_dates
            for table_dir in table_dirs
        )
    return counts_by_delivery


def run_with_as_of_exports(
    spark: SparkSession,
    data_dir: str,
    output_root: str,
    delivery_dates: Sequence[date] = (),
) -> list[date]:
    """Process the given deliveries of the plays table, defaulting to all unprocessed deliveries.

    Each is joined to the latest ``user_exports`` and ``song_exports`` as of its delivery date.
    Returns the delivery dates that were processed.
    """
    inputs = Inputs(
        *read_tables(spark, data_dir, "plays", "user_exports", "song_exports")
    )
    outputs = OutputTables(output_root)
    paths.make_dirs(spark, outputs.processed)
    if not delivery_dates:
        # The last KPI's export is published last, so its partition marks a delivery as complete.
        all_dates = distinct_values(inputs.plays, "delivery_date")
        completed_dates = parquet.find_existing_partitions(
            spark, outputs.export(KPIS[-1].name), "delivery_date", all_dates
        )
        delivery_dates = [day for day in all_dates if day not in completed_dates]
    if delivery_dates:
        write_deliveries(
            assign_export_versions(inputs, delivery_dates), outputs, delivery_dates
        )
    return list(delivery_dates)


def deliveries_with_own_exports(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Process all pending deliveries with their as-of exports and return the stored plays."""
    outputs = OutputTables(output_root or new_scratch_path(spark, "own-exports"))
    run_with_as_of_exports(spark, data_dir, outputs.root)
    schema = get_processed_schema("delivery_date", "source_no", *VERSION_COLUMNS)
    return parquet.read_with_schema(spark, outputs.processed, schema).select(
        *(
            "delivery_date",
            "source_no",
            "listen_date",
            "user_id",
            "track_id",
            "listen_time",
        ),
        *VERSION_COLUMNS,
        *("user_age", "user_country", "track_name", "track_genre", "duration_seconds"),
    )
