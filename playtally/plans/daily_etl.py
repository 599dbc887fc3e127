"""Main ETL job: write a processed table, six daily KPI tables and six keyed exports per source."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.layout import SOURCES, OutputTables
from playtally.operators.dimensions import deduplicate_songs, deduplicate_users
from playtally.operators.enrichment import (
    processed_rows,
    get_processed_schema,
    utc_today,
)
from playtally.operators.kpis import union_kpi_tables
from playtally.plans import kpi_outputs
from playtally.plans.kpi_outputs import Partitions, Progress, log_stored
from playtally.sources.landing import read_data_root
from playtally.sources.tables import Inputs
from playtally.storage import parquet, paths
from playtally.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Checkpoint stages, tracked per run and source.
PROCESSED = "PROCESSED"
FINISHED = "FINISHED"


@dataclass(frozen=True)
class _ResumableRun:
    """The write steps of one run, resumable by restarting with the same ``run_id``.

    Checkpoint markers are stored inside each source's processed table. Any other run overwrites
    that table first, deleting the markers, so a marker never refers to data that has been replaced.
    """

    spark: SparkSession
    outputs: OutputTables
    run_date: date
    run_id: str | None
    one_row_per_key: bool
    on_stored: Progress

    def pending(self, stage: str, sources: Sequence[int]) -> list[int]:
        """Return the sources that have not reached ``stage`` in this run."""
        if self.run_id is None:
            return list(sources)
        return [
            n
            for n in sources
            if not paths.exists(self.spark, self._mark_path(stage, n))
        ]

    def store_processed(self, inputs: Inputs, sources: Sequence[int]) -> None:
        """Overwrite each pending source's processed table, joining the dimensions only once."""
        if not (pending_sources := self.pending(PROCESSED, sources)):
            return
        plays = inputs.plays.where(F.col("source_no").isin(pending_sources)).drop(
            "delivery_date"
        )
        with kpi_outputs.reported(
            inputs.with_plays(plays), pending_sources
        ) as observed_inputs:
            join_inputs = (
                _deduplicate_dimensions(observed_inputs)
                if self.one_row_per_key
                else observed_inputs
            )
            processed = processed_rows(
                join_inputs, self.run_date, ["source_no", "listen_date"]
            )
            table_path = self.outputs.processed
            parquet.overwrite_each(
                processed, table_path, "source_no", pending_sources, "listen_date"
            )
        for source_no in pending_sources:
            self._mark(PROCESSED, source_no)
        self.on_stored(self.outputs.processed)

    def store_kpis(self, sources: Sequence[int]) -> None:
        """Overwrite the KPI tables and keyed exports, using one query plan for all ``sources``."""
        partitions = Partitions("source_no", sources)
        schema = get_processed_schema("source_no")
        processed = parquet.read_partitions(
            self.spark, self.outputs.processed, schema, *partitions
        )
        kpi_tables = kpi_outputs.kpis_of_processed(processed, ["source_no"])
        exports = kpi_outputs.with_keys(kpi_tables)
        kpi_outputs.store_tables(
            kpi_tables, self.outputs.kpi, partitions, self.on_stored
        )
        kpi_outputs.store_tables(
            exports, self.outputs.export, partitions, self.on_stored
        )
        for source_no in sources:
            self._mark(FINISHED, source_no)

    def _mark_path(self, stage: str, source_no: int) -> str:
        partition_dir = f"{self.outputs.processed}/source_no={source_no}"
        return f"{partition_dir}/_{stage}_{self.run_id.encode().hex()}"

    def _mark(self, stage: str, source_no: int) -> None:
        if self.run_id is not None:
            paths.publish_text(
                self.spark, self._mark_path(stage, source_no), self.run_id
            )


def _deduplicate_dimensions(inputs: Inputs) -> Inputs:
    return Inputs(
        inputs.plays, deduplicate_users(inputs.users), deduplicate_songs(inputs.songs)
    )


def run_daily_etl(
    spark: SparkSession,
    data_root: str,
    output_root: str | None = None,
    *,
    run_date: date | None = None,
    run_id: str | None = None,
    required_sources: Sequence[int] = SOURCES,
    skip_bad_files: bool = True,
    one_row_per_key: bool = False,
    on_stored: Progress = log_stored,
) -> Sequence[int]:
    """Validate, enrich and clean the plays under ``data_root`` and write each source's outputs.

    Outputs go under ``output_root``, which defaults to ``data_root``. Outputs of skipped sources
    are left unchanged. Pass the same ``run_id`` to resume an interrupted run on unchanged input
    without repeating completed stages. ``one_row_per_key`` first deduplicates users and songs by
    ID to prevent join fan-out. Returns the sources that were not skipped.
    """
    outputs = OutputTables(output_root or data_root)
    run = _ResumableRun(
        spark, outputs, run_date or utc_today(), run_id, one_row_per_key, on_stored
    )
    try:
        inputs, sources = read_data_root(
            spark, data_root, required_sources, skip_bad_files
        )
        pending_sources = run.pending(FINISHED, sources)
        if sources and not pending_sources:
            log.info("run %s has already finished", run_id)
            return sources
        run.store_processed(inputs, pending_sources)
        run.store_kpis(pending_sources)
    except Exception as error:
        log.error("the KPI job on %s failed: %s", data_root, error)
        raise
    return sources


def daily_kpi_etl(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Run the main job and return the union of its keyed exports, labeled by the ``kpi`` column."""
    outputs = OutputTables(output_root or new_scratch_path(spark, "daily-etl"))
    sources = run_daily_etl(spark, data_dir, outputs.root)
    return union_kpi_tables(
        kpi_outputs.read_exports(spark, outputs, sources), ["source_no"]
    )
