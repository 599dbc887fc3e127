"""Upserts and merges on plain Parquet, which has no native MERGE support."""

import json
import logging
import uuid
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.errors import LoadError
from playtally.operators.ranking import first_per_group
from playtally.storage import paths
from playtally.storage.parquet import cluster_for_write, empty_table
from playtally.storage.scratch import cached

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Row counts for a load: rows with a key, and rows dropped because their key was null."""

    keyed: int
    without_key: int


class _TableVersion(NamedTuple):
    """Metadata for one table version: its schema and the load ID of each month partition."""

    version: int
    schema: dict | None
    months: dict[str, str]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table with one row per ``key``.

    Rows are partitioned by the month of ``day``, a date column that must be functionally dependent
    on the key. Each write stores the affected months in a new directory, then commits a small
    pointer file that maps every month to its current directory. Readers see the previous version
    until that commit, so an interrupted write is safe to retry.

    Input rows are deduplicated by key, keeping the first row according to ``order_by``.
    The table schema is the union of all loaded schemas; missing columns are filled with null.
    """

    spark: SparkSession
    path: str
    key: str
    day: str = "date"

    def exists(self) -> bool:
        return self._pointer().schema is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later writes."""
        pointer = self._pointer()
        if pointer.schema is None:
            raise FileNotFoundError(f"nothing has been loaded into {self.path}")
        return self._read(pointer, StructType.fromJson(pointer.schema), pointer.months)

    def upsert(
        self, items: DataFrame, order_by: Sequence[Column] = (), cache: bool = True
    ) -> LoadCounts:
        """Insert new rows and fully replace those with matching keys, leaving the rest unchanged.

        A first pass over the key and date columns finds the months to rewrite and the row counts.
        ``cache`` is unnecessary for that pass when ``items`` is read directly from files.
        """
        with cached(items) if cache else nullcontext():
            month_if_keyed = F.when(F.isnotnull(self.key), self._month())
            counts_by_month = dict(items.groupBy(month_if_keyed).count().collect())
            null_key_count = counts_by_month.pop(None, 0)
            pointer = self._pointer()
            existing = self._read(
                pointer, self._united(pointer, items), counts_by_month
            )
            self._publish(
                pointer, self._put(items, existing, order_by), counts_by_month
            )
        if null_key_count:
            log.warning("%s: kept out %d rows without a key", self.path, null_key_count)
        return LoadCounts(sum(counts_by_month.values()), null_key_count)

    def replace_days(
        self, items: DataFrame, days: Collection[date], order_by: Sequence[Column] = ()
    ) -> None:
        """Replace all rows for ``days`` with those days' rows of ``items``, dropping null keys."""
        pointer = self._pointer()
        months = {str(day.replace(day=1)) for day in days}
        is_target_day = F.col(self.day).isin(list(days))
        retained = self._read(pointer, self._united(pointer, items), months).where(
            ~is_target_day
        )
        self._publish(
            pointer, self._put(items.where(is_target_day), retained, order_by), months
        )

    def sync(self, items: DataFrame, order_by: Sequence[Column] = ()) -> DataFrame:
        """Sync the table to match ``items``, dropping null keys and rewriting only changed months.

        Returns the change set: the key, ``action`` (insert, update or delete) and the ``old`` and
        ``new`` rows as structs.
        """
        pointer = self._pointer()
        sort_order = [*order_by, F.asc(self.key)]
        existing = self._read(pointer, self._united(pointer, items), pointer.months)
        items = existing.limit(0).unionByName(items, allowMissingColumns=True)
        with cached(
            first_per_group(items.dropna(subset=self.key), [self.key], sort_order)
        ) as deduped:
            changed_day = F.coalesce("new", "old")[self.day].alias(self.day)
            months = (
                self._differences(existing, deduped)
                .select(changed_day)
                .select(self._month())
            )
            changed_months = [month for (month,) in months.distinct().collect()]
            self._publish(
                pointer,
                cluster_for_write(deduped.where(self._month().isin(changed_months))),
                changed_months,
            )
        before, after = (
            self._read(p, items.schema, changed_months)
            for p in (pointer, self._pointer())
        )
        return self._differences(before, after)

    def superseded_folders(self) -> list[str]:
        """List load directories unused by the current version, for a retention job to expire."""
        active_loads = set(self._pointer().months.values())
        loads = paths.list_dir(self.spark, f"{self.path}/loads")
        return [
            f"{self.path}/loads/{name}" for name in loads if name not in active_loads
        ]

    def _month(self) -> Column:
        return F.trunc(self.day, "month").cast("string")

    def _united(self, pointer: _TableVersion, items: DataFrame) -> StructType:
        """Append new columns to the schema. Reject type changes, which break reads of old files."""
        existing = (
            StructType.fromJson(pointer.schema) if pointer.schema else StructType()
        )
        for name, dtype in items.dtypes:
            if (
                name in existing.names
                and dtype != existing[name].dataType.simpleString()
            ):
                raise LoadError(
                    f"{self.path} stores {existing[name].simpleString()}, not {dtype}"
                )
        return StructType(
            [*existing, *(f for f in items.schema if f.name not in existing.names)]
        )

    def _put(
        self, items: DataFrame, existing: DataFrame, order_by: Sequence[Column]
    ) -> DataFrame:
        incoming = items.dropna(subset=self.key).withColumn("_new", F.lit(True))
        combined = existing.withColumn("_new", F.lit(False)).unionByName(
            incoming, allowMissingColumns=True
        )
        return first_per_group(combined, [self.key], [F.desc("_new"), *order_by]).drop(
            "_new"
        )

    def _differences(self, old: DataFrame, new: DataFrame) -> DataFrame:
        joined = old.select(self.key, F.struct("*").alias("old")).join(
            new.select(self.key, F.struct("*").alias("new")), self.key, "full"
        )
        action = (
            F.when(F.col("old").isNull(), "insert")
            .when(F.col("new").isNull(), "delete")
            .when(F.col("old") != F.col("new"), "update")
        )
        return joined.select(self.key, action.alias("action"), "old", "new").dropna(
            subset="action"
        )

    def _pointer(self) -> _TableVersion:
        folder = f"{self.path}/pointers"
        names = [
            name
            for name in paths.list_dir(self.spark, folder)
            if name.endswith(".json")
        ]
        if not names:
            return _TableVersion(version=0, schema=None, months={})
        return _TableVersion(
            **json.loads(paths.read_text(self.spark, f"{folder}/{names[-1]}"))
        )

    def _read(
        self, pointer: _TableVersion, schema: StructType, months: Collection[str]
    ) -> DataFrame:
        partition_dirs = [
            f"{self.path}/loads/{load_id}/month={month}"
            for month, load_id in pointer.months.items()
            if month in months
        ]
        if not partition_dirs:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*partition_dirs)

    def _publish(
        self, pointer: _TableVersion, items: DataFrame, months: Collection[str]
    ) -> None:
        """Write ``items`` as the new contents of ``months``, then commit a new table version."""
        if not months and pointer.schema is not None:
            return
        version = pointer.version + 1
        load_id = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        load_dir = f"{self.path}/loads/{load_id}"
        items.withColumn("month", self._month()).write.partitionBy("month").parquet(
            load_dir
        )
        written = set(paths.list_dir(self.spark, load_dir))
        load_by_month = {
            month: old_id
            for month, old_id in pointer.months.items()
            if month not in months
        }
        load_by_month.update(
            {month: load_id for month in months if f"month={month}" in written}
        )
        pointer_json = json.dumps(
            _TableVersion(version, items.schema.jsonValue(), load_by_month)._asdict()
        )
        paths.publish_text(
            self.spark, f"{self.path}/pointers/{version:010d}.json", pointer_json
        )
