"""Erase the plays and user data of closed accounts from date-partitioned tables.

Only partitions containing those accounts are rewritten. Retained rows are staged in a journal
first, so a failure during partition replacement loses no data: the next run replays the journal.
Journal files are moved into the table, so the rows are written once and need no shuffle.
"""

import json
import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from playtally.errors import InputError
from playtally.layout import OutputTables
from playtally.operators.enrichment import processed_rows
from playtally.operators.joins import join_dimensions, union_all
from playtally.operators.sizing import measure_join_sides
from playtally.operators.values import distinct_values
from playtally.session import SMALL_SPLIT_SETTINGS, default_settings, run_concurrently
from playtally.sources.tables import read_inputs, read_table
from playtally.storage import parquet, paths
from playtally.storage.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)


def find_closed_accounts(user_exports: DataFrame) -> DataFrame:
    """Return each ``user_id`` that appears in an earlier export but not in the latest one."""
    (latest_date,) = user_exports.agg(F.max("export_date")).first()
    last_seen = user_exports.groupBy("user_id").agg(
        F.max("export_date").alias("last_seen")
    )
    return materialize(
        last_seen.where(F.col("last_seen") < latest_date).select("user_id").dropna()
    )


@dataclass(frozen=True)
class DatedTable:
    """A single-writer table with a ``user_id`` column, partitioned by the date column ``day``."""

    spark: SparkSession
    path: str
    day: str
    schema: StructType

    @classmethod
    def stored_at(cls, spark: SparkSession, path: str) -> "DatedTable":
        """Open the table at ``path``; raise ``InputError`` unless partitioned by one date column."""
        partition_cols = {
            folder.partition("=")[0] for folder in paths.glob_paths(spark, path, "*=*")
        }
        if len(partition_cols) != 1 or paths.glob_paths(spark, path, "*=*/*=*"):
            raise InputError(f"{path} is not partitioned by exactly one column")
        (date_col,), schema = partition_cols, spark.read.parquet(path).schema
        if schema[date_col].dataType != DateType():
            raise InputError(f"{path} is partitioned by {date_col}, which is no date")
        return cls(spark, path, date_col, schema)

    @property
    def _journal(self) -> str:
        return f"{self.path}/_erasure/rows"

    def rows_per_date(self, count_col: str) -> DataFrame:
        df = parquet.read_with_schema(self.spark, self.path, self.schema)
        return df.groupBy(F.col(self.day).alias("date")).agg(
            F.count("*").alias(count_col)
        )

    def erase(self, accounts: DataFrame) -> DataFrame:
        """Delete the accounts' rows; return ``erased_rows`` and ``erased_accounts`` per date."""
        self._finish_from_journal()
        df = parquet.read_with_schema(self.spark, self.path, self.schema)
        (accounts_side,) = measure_join_sides([accounts])
        candidates = (
            df.join(accounts_side.hinted(), "user_id", "left_semi")
            if accounts_side.fits
            else df
        )
        erased_counts = materialize(
            candidates.groupBy(F.col(self.day).alias("date"), "user_id")
            .count()
            .join(accounts_side.hinted(), "user_id")
            .groupBy("date")
            .agg(
                F.sum("count").alias("erased_rows"),
                F.count("*").alias("erased_accounts"),
            )
        )
        if dates := distinct_values(erased_counts, "date"):
            affected_df = parquet.read_partitions(
                self.spark, self.path, self.schema, self.day, dates
            )
            retained_df = join_dimensions(
                affected_df, {"user_id": accounts_side}, "left_anti"
            )
            with default_settings(self.spark, SMALL_SPLIT_SETTINGS):
                parquet.write_table(
                    retained_df.to(self.schema), self._journal, [self.day]
                )
            paths.publish_text(
                self.spark, f"{self._journal}/_DAYS", json.dumps(dates, default=str)
            )
            self._finish_from_journal()
        log.info("%s: rewrote %d dates", self.path, len(dates))
        return erased_counts

    def _finish_from_journal(self) -> None:
        """Replace the affected partitions from a fully written journal, then truncate it."""
        commit_marker = f"{self._journal}/_DAYS"
        cleared_marker = f"{self._journal}/_CLEARED"
        if paths.exists(self.spark, commit_marker):
            iso_dates = json.loads(paths.read_text(self.spark, commit_marker))
            dates = [date.fromisoformat(iso_date) for iso_date in iso_dates]
            parquet.rebuild_partitions(self._undated_rows(), self.path, self.day, dates)
            # Once a file has been moved out of the journal, a retry must not clear its partition.
            paths.move(self.spark, commit_marker, cleared_marker)
        if not paths.exists(self.spark, cleared_marker):
            return
        for file in paths.glob_paths(self.spark, self._journal, f"{self.day}=*/part-*"):
            paths.move(self.spark, f"{self._journal}/{file}", f"{self.path}/{file}")
        parquet.write_table(parquet.empty_table(self.spark, self.schema), self._journal)

    def _undated_rows(self) -> DataFrame:
        """Read unpartitioned journal files left by an interrupted run of an earlier version."""
        files = paths.glob_paths(self.spark, self._journal, "part-*")
        file_paths = [f"{self._journal}/{file}" for file in files]
        return parquet.read_partition_dirs(
            self.spark, self._journal, self.schema, file_paths
        )


def erase_and_audit(table: DatedTable, accounts: DataFrame) -> DataFrame:
    """Erase the accounts and return before/after row counts and erasure counts per date."""
    counts_before = materialize(table.rows_per_date("rows_before"))
    erased_counts = table.erase(accounts)
    counts_after = table.rows_per_date("rows_after")
    return (
        counts_before.join(erased_counts, "date", "left")
        .join(counts_after, "date", "left")
        .fillna(0)
    )


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the processed and raw plays tables, then erase closed accounts from both."""
    inputs = read_inputs(spark, data_dir)
    root = output_root or new_scratch_path(spark, "erasure")
    accounts = find_closed_accounts(read_table(spark, data_dir, "user_exports"))
    table_specs = {
        "processed": (
            processed_rows(inputs),
            OutputTables(root).processed,
            "listen_date",
        ),
        "archive": (inputs.plays, f"{root}/archived_plays", "delivery_date"),
    }

    def write_and_erase(name: str) -> DataFrame:
        df, path, date_col = table_specs[name]
        table = DatedTable(
            spark, path, date_col, parquet.overwrite(df, path, [date_col]).schema
        )
        return erase_and_audit(table, accounts).select(F.lit(name).alias("store"), "*")

    return union_all(run_concurrently(spark, write_and_erase, table_specs))
