"""Shared lifecycle and replay logic for the streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtally.operators.cleaning import clean_plays, delay_days
from playtally.operators.values import split_into_chunks, distinct_values
from playtally.session import default_settings
from playtally.sources.inbox import Inbox
from playtally.storage import parquet, paths
from playtally.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Event-time jobs accept plays delivered on the play date or up to this many days later.
MAX_DELAY_DAYS = 7
REPLAY_BATCHES = 3

STREAM_SETTINGS = {
    # Keep state on disk rather than on the heap, and upload only the changelog on each commit.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions locally before the shuffle to reduce skew from high-volume accounts.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Expired state is evicted with the next delivery; no output depends on that eviction.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming query over an inbox, with its output tables and checkpoint in ``folder``.

    Spark reprocesses a micro-batch if the job stops before committing it, so every job's writes
    must be idempotent.
    """

    inbox: Inbox
    folder: str

    @property
    def spark(self) -> SparkSession:
        return self.inbox.spark

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the job's streaming query and sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``."""
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with default_settings(self.spark, {**STREAM_SETTINGS, **shuffle_settings}):
            return (
                self.writer()
                .trigger(**trigger)
                .start(checkpointLocation=self.checkpoint)
            )

    def run(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        with self._arrivals():
            query = self.start(availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        _log_dropped_rows(query)

    def catch_up(self, query: StreamingQuery) -> None:
        """Block until the running query has processed all currently available files."""
        with self._arrivals():
            query.processAllAvailable()

    def follow(self, interval_seconds: float) -> None:
        """Poll for new files every ``interval_seconds`` until the query is stopped."""
        query = self.start(processingTime=f"{interval_seconds} seconds")
        last_batch_id = -1
        try:
            while query.isActive:
                self.catch_up(query)
                last_batch_id = _log_dropped_rows(query, last_batch_id)
            query.awaitTermination()
        finally:
            query.stop()

    def finish_files(self, files: list[tuple[str, int]]) -> None:
        """Hook called with the processed files that are still in the inbox."""

    def files(self) -> DataFrame:
        """Return the ``Inbox.check_headers`` result for every file the job has received."""
        paths.make_dirs(self.spark, self._ledger)
        schema = (
            "path string, delivery_date date, source_no int, missing_columns string"
        )
        return self.spark.read.schema(schema).parquet(self._ledger).distinct()

    @property
    def _ledger(self) -> str:
        return f"{self.folder}/files"

    @contextmanager
    def _arrivals(self) -> Iterator[None]:
        """Move new files to intake and record them. The block must process all intake files."""
        self.inbox.take_in()
        files = self.inbox.taken_in()
        marker_dir = f"{self._ledger}/_recorded"
        recorded_dirs = set(paths.list_dir(self.spark, marker_dir))
        if new_files := [
            file for file in files if _get_intake_dir(file) not in recorded_dirs
        ]:
            self.inbox.check_headers(new_files).write.mode("append").parquet(
                self._ledger
            )
            for intake_dir in set(map(_get_intake_dir, new_files)):
                paths.publish_text(self.spark, f"{marker_dir}/{intake_dir}", "")
        yield
        self.finish_files(files)


def _get_intake_dir(file: tuple[str, int]) -> str:
    return file[0].split("/")[1]


def _log_dropped_rows(query: StreamingQuery, last_batch_id: int = -1) -> int:
    """Warn of rows that later batches found behind the watermark; return the last batch seen."""
    batches = [
        p for p in query.recentProgress if p.batchId > last_batch_id and p.numInputRows
    ]
    for batch in batches:
        if dropped := sum(
            state.numRowsDroppedByWatermark for state in batch.stateOperators
        ):
            log.warning(
                "batch %d: %d rows were dropped behind the watermark; was a delivery held up?",
                batch.batchId,
                dropped,
            )
    return max((batch.batchId for batch in batches), default=last_batch_id)


def filter_on_time_plays(plays: DataFrame) -> DataFrame:
    """Return the cleaned plays delivered 0 to ``MAX_DELAY_DAYS`` days after their play date."""
    return clean_plays(plays).where(delay_days().between(0, MAX_DELAY_DAYS))


def store_batch_totals(
    totals: DataFrame, batch_id: int, path: str, day_column: str = "date"
) -> tuple[list[date], DataFrame]:
    """Write a micro-batch's totals; return the affected days and their totals from all batches."""
    batch_totals = parquet.cluster_for_write(totals, day_column).withColumn(
        "batch_id", F.lit(batch_id)
    )
    days = parquet.replace_and_list_partitions(
        batch_totals, path, [day_column, "batch_id"]
    )
    return days, parquet.read_partitions(
        totals.sparkSession, path, totals.schema, day_column, days
    )


def create_scratch_locations(spark: SparkSession) -> tuple[Inbox, str]:
    """A new inbox and job folder under ``spark.checkpoint.dir``."""
    root = new_scratch_path(spark, "stream")
    return Inbox(spark, root), f"{root}/job"


def replay(
    job: StreamJob, plays: DataFrame, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay stored plays through a job in delivery order, one run per batch; return its output.

    Use this to backfill a new streaming table before it starts processing live files.
    """
    date_chunks = split_into_chunks(
        distinct_values(plays, "delivery_date"), num_batches
    )
    batches = [
        plays.where(F.col("delivery_date").between(days[0], days[-1]))
        for days in date_chunks
    ]
    for batch in batches or [plays]:
        job.inbox.deliver(batch)
        job.run()
    return job.read()
