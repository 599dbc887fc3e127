"""Read and overwrite plain Parquet tables, in full or by partition."""

import re
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.session import default_settings, run_concurrently
from playtally.storage import paths

# Entries that Spark writes to a table directory: markers, checksums, data files and partitions.
_TABLE_ENTRY_PATTERN = re.compile(r"[._].*|part-.*\.parquet|\w+=.*")
# Dictionary encoding costs more than it saves for these high-cardinality columns. Use plain
# encoding and let the codec compress repeated values.
_PLAIN_ENCODED_COLUMNS = (
    *("user_id", "user_name", "listen_time", "track_id", "id", "artists", "album_name"),
    *("track_name", "duration_ms", "duration_seconds", "loudness", "tempo"),
)
_ENCODING_OPTIONS = {
    "parquet.compression.codec.zstd.level": "6",
    **{f"parquet.enable.dictionary#{name}": "false" for name in _PLAIN_ENCODED_COLUMNS},
}
# Spark's default INT96 timestamps take 12 bytes; TIMESTAMP_MICROS stores them losslessly in 8.
_TIMESTAMP_MICROS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def cluster_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows so that a partitioned write produces few, evenly sized files.

    Unlike ``repartition``, a rebalance splits skewed partitions across several tasks.
    """
    return rows.hint("rebalance", *columns)


def build_compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's Parquet codec, or zstd, which compresses plays best."""
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return rows.write.options(compression=codec, **_ENCODING_OPTIONS)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table in the column order of ``schema``, even if it is empty."""
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


def find_existing_partitions(
    spark: SparkSession, path: str, column: str, values: Iterable
) -> list:
    """Return the subset of ``values`` that have a top-level partition in the table."""
    folders = set(paths.list_dir(spark, path))
    return [value for value in values if f"{column}={value}" in folders]


def read_partition_dirs(
    spark: SparkSession, path: str, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read the given partition directories, if any, without listing the rest of the table."""
    if not folders:
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*folders).to(schema.toNullable())


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, values: Iterable
) -> DataFrame:
    """Read the given top-level partitions, skipping any that do not exist."""
    folders = [
        f"{path}/{column}={value}"
        for value in find_existing_partitions(spark, path, column, values)
    ]
    return read_partition_dirs(spark, path, schema, folders)


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a whole table. Raise ``FileExistsError`` if ``path`` contains unrelated entries."""
    for name in paths.list_dir(rows.sparkSession, path):
        if not _TABLE_ENTRY_PATTERN.fullmatch(name):
            raise FileExistsError(f"{path} holds {name}, which is no part of a table")
    writer = (
        build_compressed_writer(rows)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    with default_settings(rows.sparkSession, _TIMESTAMP_MICROS_SETTINGS):
        writer.partitionBy(*partition_by).parquet(path)


def overwrite(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a whole table and read it back."""
    write_table(rows, path, partition_by)
    return read_with_schema(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows``. The write is idempotent."""
    writer = (
        build_compressed_writer(rows)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    with default_settings(rows.sparkSession, _TIMESTAMP_MICROS_SETTINGS):
        writer.partitionBy(*partition_by).parquet(path)


def replace_and_list_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> list:
    """Run ``replace_partitions`` and return the top-level partition values written."""
    observation = Observation()
    values = F.collect_set(partition_by[0]).alias("values")
    replace_partitions(rows.observe(observation, values), path, partition_by)
    return sorted(observation.get["values"])


def rebuild_partitions(
    rows: DataFrame, path: str, column: str, values: Iterable
) -> None:
    """Overwrite the given partitions with ``rows``, truncating any that receive no rows."""
    written = replace_and_list_partitions(rows, path, [column])
    dirs_to_truncate = [
        f"{path}/{column}={value}" for value in sorted(set(values) - set(written))
    ]
    run_concurrently(
        rows.sparkSession,
        partial(write_table, rows.drop(column).limit(0)),
        dirs_to_truncate,
    )


def overwrite_each(
    rows: DataFrame, path: str, column: str, values: Iterable, subpartition_column: str
) -> None:
    """Overwrite the table at ``<path>/<column>=<value>`` for each value in a single write.

    Each is partitioned by ``subpartition_column`` and truncated first to remove stale partitions.
    """
    spark, values = rows.sparkSession, list(values)
    for value in find_existing_partitions(spark, path, column, values):
        empty_df = empty_table(spark, rows.schema).drop(column)
        write_table(empty_df, f"{path}/{column}={value}", [subpartition_column])
    replace_partitions(rows, path, [column, subpartition_column])
    for value in values:
        paths.make_dirs(spark, f"{path}/{column}={value}")
