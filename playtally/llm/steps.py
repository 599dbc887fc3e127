"""Materialised job steps, for corpus-sized intermediate data.

Each step is a compressed table in shared storage, so completed steps survive executor loss. A
step's shuffle files are cleaned up once it is written, which keeps a job's peak disk usage close
to that of its largest step.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playtally.session import default_settings
from playtally.storage import paths
from playtally.storage.scratch import new_scratch_path

STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Rows can be megabytes long, and a reader holds a whole row group in memory.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
PARTS_PER_TASK = 8
# Spark's limit for a bucketed table.
MAX_BUCKETS = 100_000


def tasks_for(spark: SparkSession, parts: int) -> int:
    """Choose a task count that keeps the cluster busy while limiting task start-up overhead."""
    return min(
        max(parts // PARTS_PER_TASK, spark.sparkContext.defaultParallelism), MAX_BUCKETS
    )


def _write_step(rows: DataFrame, step_dir: str, parts: int | None) -> DataFrame:
    spark = rows.sparkSession
    table_name = f"step_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").options(path=step_dir, **WRITE_OPTIONS)
    with default_settings(spark, STEP_SETTINGS):
        if parts is None:
            writer.save()
            return spark.read.schema(rows.schema).parquet(step_dir)
        writer.bucketBy(tasks_for(spark, parts), "part").saveAsTable(table_name)
    # Bucketing requires a catalog entry, which can be dropped once the table is resolved.
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table


def store(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """Materialise ``rows`` into a table that is deleted when the application exits.

    Pass ``parts``, the number of ``part`` values, to bucket the table by that column so that
    grouping by it needs no further shuffle.
    """
    step_dir = new_scratch_path(rows.sparkSession, "step")
    table = _write_step(rows, step_dir, parts)
    fs, path = paths.get_fs_and_path(rows.sparkSession, step_dir)
    fs.deleteOnExit(path)
    return table


@contextmanager
def stored(rows: DataFrame, parts: int | None = None) -> Iterator[DataFrame]:
    """Materialise ``rows`` like ``store``, but delete the scratch directory on context exit."""
    step_dir = new_scratch_path(rows.sparkSession, "step")
    try:
        yield _write_step(rows, step_dir, parts)
    finally:
        fs, path = paths.get_fs_and_path(rows.sparkSession, step_dir)
        fs.delete(path, True)
