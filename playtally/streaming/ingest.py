"""Streaming jobs that append rows to a table partitioned by date and then by batch ID.

Writes are idempotent: a replayed micro-batch overwrites its own partitions.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from playtally.layout import RAW_FOLDER
from playtally.operators.bloom import apply_bloom_filter
from playtally.operators.cleaning import (
    clean_plays,
    load_order,
    parse_plays,
    log_null_counts,
)
from playtally.operators.enrichment import (
    SUMMARY_COLUMNS,
    with_partition_column,
    processed_rows,
    get_processed_schema,
)
from playtally.operators.gates import PLAY_FILES
from playtally.operators.values import distinct_values
from playtally.plans.restore import restore_deliveries
from playtally.schemas import PLAY_FIELDS, RAW_PLAY_FIELDS, to_ddl
from playtally.sources.inbox import Inbox
from playtally.sources.tables import Inputs, read_inputs, read_table
from playtally.storage import objects, parquet, paths
from playtally.storage.archive import archive_files
from playtally.storage.scratch import cached, new_scratch_path
from playtally.streaming.base import StreamJob, replay, create_scratch_locations

LOAD_KEY_COLUMNS = ["delivery_date", "source_no"]
BATCH_PARTITIONS = ("listen_date", "batch_id")
NULL_COUNT_COLUMNS = [f"null_{name}s" for name in PLAY_FIELDS]


@dataclass(frozen=True)
class IngestJob(StreamJob):
    """Ingests each incoming play file into the processed table exactly once, then archives it."""

    users: DataFrame
    songs: DataFrame

    @property
    def table(self) -> str:
        return f"{self.folder}/processed_data"

    @property
    def _counts(self) -> str:
        return f"{self.folder}/batch_counts"

    def writer(self) -> DataStreamWriter:
        for folder in (self.table, self._counts):
            paths.make_dirs(self.spark, folder)
        return self.inbox.stream().writeStream.foreachBatch(self.add_batch)

    def add_batch(self, plays: DataFrame, batch_id: int) -> None:
        with cached(parse_plays(plays)) as parsed_df:
            null_count_exprs = (
                F.count_if(F.isnull(c)).alias(n)
                for c, n in zip(PLAY_FIELDS, NULL_COUNT_COLUMNS)
            )
            counts_df = parsed_df.groupBy(*LOAD_KEY_COLUMNS).agg(
                F.count("*").alias("delivered_rows"), *null_count_exprs
            )
            counts_df = parquet.overwrite(
                counts_df, f"{self._counts}/batch_id={batch_id}"
            )
            inputs = with_partition_column(
                Inputs(parsed_df, self.users, self.songs), "batch_id", batch_id
            )
            processed_df = processed_rows(
                inputs, arrange_by=BATCH_PARTITIONS, read_once=False
            )
            parquet.replace_partitions(processed_df, self.table, BATCH_PARTITIONS)
        for delivery_date, source_no, _, *null_counts in counts_df.collect():
            log_null_counts(f"{delivery_date} streams{source_no}", null_counts)

    def finish_files(self, files: list[tuple[str, int]]) -> None:
        if files:
            archive_files(objects.as_listing(self.spark, files), self.inbox.root)

    def read(self) -> DataFrame:
        schema = get_processed_schema("source_no", "delivery_date")
        return parquet.read_with_schema(self.spark, self.table, schema)

    def account(self) -> DataFrame:
        """Return the status and the delivered, null and processed counts per delivery and source.

        Files with missing columns are skipped, and their nulls are not counted.
        """
        measures = ["delivered_rows", *NULL_COUNT_COLUMNS]
        fields = {
            name: RAW_PLAY_FIELDS[name] for name in LOAD_KEY_COLUMNS
        } | dict.fromkeys(measures, "bigint")
        batch_counts_df = self.spark.read.schema(to_ddl(fields)).parquet(self._counts)
        delivered_df = batch_counts_df.groupBy(*LOAD_KEY_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        processed_df = (
            self.read()
            .groupBy(*LOAD_KEY_COLUMNS)
            .agg(F.count("*").alias("processed_rows"))
        )
        files_df = (
            self.files()
            .groupBy(*LOAD_KEY_COLUMNS)
            .agg(F.max("missing_columns").alias("missing_columns"))
        )
        has_all_columns = F.col("missing_columns") == ""
        return (
            files_df.join(delivered_df, LOAD_KEY_COLUMNS, "left")
            .join(processed_df, LOAD_KEY_COLUMNS, "left")
            .select(
                *LOAD_KEY_COLUMNS,
                F.when(has_all_columns, "ingested")
                .otherwise("skipped")
                .alias("status"),
                "missing_columns",
                F.zeroifnull("delivered_rows").alias("delivered_rows"),
                *(
                    F.when(has_all_columns, F.zeroifnull(name)).alias(name)
                    for name in NULL_COUNT_COLUMNS
                ),
                F.zeroifnull("processed_rows").alias("processed_rows"),
            )
        )


def stream_recurring_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded deliveries under their three daily file names and report on each file.

    Some deliveries land before the query starts, one while it runs, and the rest are picked up on restart.
    """
    (plays, users, songs), root = read_inputs(spark, data_dir), new_scratch_path(
        spark, "recurring"
    )
    manifest_df = read_table(spark, data_dir, "landing_files").where(
        F.col("path").isin(*PLAY_FILES)
    )
    restore_deliveries(manifest_df, plays, f"{root}/sender")
    job = IngestJob(Inbox(spark, root, "csv"), f"{root}/job", users, songs)

    def deliver_files(dates: list[date]) -> None:
        for delivery_date in dates:
            source_dir = f"{root}/sender/{delivery_date}/{RAW_FOLDER}"
            for path, _ in list(paths.list_visible_files(spark, source_dir)):
                paths.move(spark, source_dir + path, job.inbox.folder + path)
            job.inbox.take_in(delivery_date)

    delivery_dates = distinct_values(manifest_df, "delivery_date")
    midpoint = len(delivery_dates) // 2
    deliver_files(delivery_dates[:midpoint])
    query = job.start(processingTime="0 seconds")
    try:
        job.catch_up(query)
        deliver_files(delivery_dates[midpoint : midpoint + 1])
        job.catch_up(query)
    finally:
        query.stop()
    deliver_files(delivery_dates[midpoint + 1 :])
    job.run()
    return job.account()


def stream_ingest_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream play files into the processed table and return its summary columns."""
    plays, users, songs = read_inputs(spark, data_dir)
    return replay(
        IngestJob(*create_scratch_locations(spark), users, songs), plays
    ).select(*SUMMARY_COLUMNS)


@dataclass(frozen=True)
class DedupJob(StreamJob):
    """Deduplicates plays, keeping the first occurrence no matter how late duplicates arrive.

    Each batch is anti-joined against the target table, so no state accumulates on the executors.
    Duplicates share the original's date, so only the batch's date partitions are read. A Bloom
    filter built from the batch prunes those rows, so only a few of them are shuffled.
    """

    @property
    def table(self) -> str:
        return f"{self.folder}/distinct_plays"

    def writer(self) -> DataStreamWriter:
        return self.inbox.stream().writeStream.foreachBatch(self.add_batch)

    def add_batch(self, plays: DataFrame, batch_id: int) -> None:
        deduped_df = (
            clean_plays(plays)
            .groupBy(*PLAY_FIELDS, "date")
            .agg(
                F.min_by("source_no", load_order()).alias("source_no"),
                F.min("delivery_date").alias("delivery_date"),
                F.lit(batch_id).alias("batch_id"),
            )
        )
        with cached(deduped_df):
            batch_dates = distinct_values(deduped_df, "date")
            existing_dates = parquet.find_existing_partitions(
                self.spark, self.table, "date", batch_dates
            )
            existing_df = parquet.read_partitions(
                self.spark, self.table, deduped_df.schema, "date", existing_dates
            )
            late_df = deduped_df.where(F.col("date").isin(existing_dates))
            candidates_df = apply_bloom_filter(
                existing_df.where(F.col("batch_id") < batch_id), late_df, PLAY_FIELDS
            )
            new_df = parquet.cluster_for_write(
                deduped_df.join(candidates_df, [*PLAY_FIELDS, "date"], "left_anti"),
                "date",
            )
            parquet.replace_partitions(new_df, self.table, ["date", "batch_id"])

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(to_ddl(RAW_PLAY_FIELDS | PLAY_FIELDS))
        return parquet.read_with_schema(self.spark, self.table, schema)


def stream_dedup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct play with the source and delivery date of its first occurrence."""
    return replay(
        DedupJob(*create_scratch_locations(spark)), read_table(spark, data_dir, "plays")
    )
