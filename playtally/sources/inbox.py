"""Streaming source for incoming play files."""

import csv
import logging
import posixpath
import uuid
from dataclasses import dataclass
from datetime import date, datetime, timezone
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playtally.functions.csv_text import (
    field_value,
    parse_header,
    find_missing_columns,
    split_fields,
)
from playtally.layout import INTAKE_FOLDER, RAW_FOLDER
from playtally.schemas import PLAY_FIELDS, RAW_PLAY_FIELDS, to_ddl
from playtally.sources.csv_lines import cast_columns
from playtally.sources.landing import read_header, with_headers
from playtally.storage import objects, paths
from playtally.storage.parquet import build_compressed_writer
from playtally.storage.scratch import materialize

log = logging.getLogger(__name__)

# Use the CSV reader to skip each file's header. With quoting disabled and a separator that never
# occurs in the data, it returns the remaining lines unsplit.
_RAW_LINE_OPTIONS = {"header": True, "sep": "\x1c\x1d\x1e\x1f", "quote": ""}
_MISSING_INDEX = -1


@dataclass(frozen=True)
class Inbox:
    """The landing directory ``<root>/raw_data`` for play files, whose names may be reused.

    Spark tracks a stream's processed files by path, so each file is first moved to a unique
    directory under ``<root>/intake``. Streams read only from there.

    Parquet files have the schema of the plays table. CSV files are delivery files, such as
    ``raw_data/streams2/streams2.csv``, with columns in any order; missing columns are read as
    null. The source and delivery date are parsed from the path unless provided as columns. If the
    path has no date, the file's modification date is used.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    files_per_batch: int | None = None

    @property
    def folder(self) -> str:
        return f"{self.root}/{RAW_FOLDER}"

    def take_in(self, delivery_date: date | None = None) -> None:
        """Move new files to the intake directory, dated ``delivery_date`` if given."""
        intake_id = uuid.uuid4().hex
        for path, modified_ms in self._files_in(RAW_FOLDER):
            day = (
                delivery_date
                or datetime.fromtimestamp(modified_ms / 1000, timezone.utc).date()
            )
            target = f"{INTAKE_FOLDER}{day}_{intake_id}/{path.removeprefix(RAW_FOLDER)}"
            paths.move(self.spark, f"{self.root}/{path}", f"{self.root}/{target}")

    def taken_in(self) -> list[tuple[str, int]]:
        """Return the root-relative path and modification time (ms) of each intake file."""
        return self._files_in(INTAKE_FOLDER)

    def check_headers(self, files: list[tuple[str, int]]) -> DataFrame:
        """Return ``path``, ``delivery_date``, ``source_no`` and ``missing_columns`` per file.

        Logs a warning for each file missing a required column, since none of its plays are counted.
        """
        headers = with_headers(objects.as_listing(self.spark, files), self.root)
        missing = find_missing_columns(
            F.lit(list(PLAY_FIELDS)), parse_header(F.col("header"))
        )
        header_checks = materialize(
            headers.select(
                "path",
                _extract_date_from_path().try_cast("date").alias("delivery_date"),
                _extract_source_from_path().try_cast("int").alias("source_no"),
                F.array_join(missing, ",").alias("missing_columns"),
            )
        )
        for file in header_checks.where("missing_columns != ''").collect():
            log.warning("skipping %s: no %s", file.path, file.missing_columns)
        return header_checks

    def stream(self) -> DataFrame:
        # By default Spark ignores files more than a week older than the newest file.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return self._load(reader)

    def waiting(self) -> DataFrame:
        """Read the unarchived plays in the intake directory as a batch DataFrame."""
        return self._load(self.spark.read)

    def deliver(self, plays: DataFrame) -> None:
        """Append rows of the plays table to the inbox as new files."""
        df = plays.select(*RAW_PLAY_FIELDS)
        writer = (
            build_compressed_writer(df) if self.file_format == "parquet" else df.write
        )
        writer = writer.format(self.file_format).mode("append")
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        writer.options(header=True, escape='"', **whitespace_options).save(self.folder)

    def _files_in(self, prefix: str) -> list[tuple[str, int]]:
        files = paths.list_visible_files(self.spark, f"{self.root}/{prefix}")
        return [
            (prefix + path, ms)
            for path, ms in files
            if path.endswith(f".{self.file_format}")
        ]

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        intake_dir = f"{self.root}/{INTAKE_FOLDER}"
        paths.make_dirs(self.spark, intake_dir)
        reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"*.{self.file_format}"
        )
        if self.file_format == "parquet":
            return reader.schema(to_ddl(RAW_PLAY_FIELDS)).parquet(intake_dir)
        return _parse_by_header(
            reader.schema("line string").options(**_RAW_LINE_OPTIONS).csv(intake_dir)
        )


def _extract_source_from_path() -> Column:
    return F.regexp_extract("path", r"streams(\d+)", 1)


def _extract_date_from_path() -> Column:
    """Extract the path's last date, so the file name takes precedence over the intake directory."""
    return F.regexp_extract("path", r".*(\d{4}-\d\d-\d\d)", 1)


def _read_header_indices(uri: str) -> list[int]:
    folder, file_name = posixpath.split(uri)
    header = read_header(objects.open_root(folder), unquote(file_name))
    columns = next(csv.reader([header.removeprefix("\ufeff")]), [])
    return [
        columns.index(name) if name in columns else _MISSING_INDEX
        for name in RAW_PLAY_FIELDS
    ]


def _field_indices_expr(file_uri: Column) -> Column:
    """Return a struct with the index of each play column in the header of the row's file.

    A stream's files are unknown at planning time, so their headers are read on the executors.
    """

    @F.pandas_udf(to_ddl(dict.fromkeys(RAW_PLAY_FIELDS, "int")))
    def get_field_indices(uris: pd.Series) -> pd.DataFrame:
        file_codes, unique_uris = uris.factorize()
        indices = pd.DataFrame(
            map(_read_header_indices, unique_uris), columns=list(RAW_PLAY_FIELDS)
        )
        return indices.iloc[file_codes]

    return get_field_indices(file_uri)


def _parse_by_header(lines: DataFrame) -> DataFrame:
    uri = F.col("_metadata.file_path")
    split_df = lines.select(
        split_fields(F.col("line")).alias("fields"),
        _field_indices_expr(uri).alias("places"),
        F.substring_index(uri, f"/{INTAKE_FOLDER}", -1).alias("path"),
    )
    columns = {
        name: field_value(F.get("fields", f"places.{name}")) for name in RAW_PLAY_FIELDS
    }
    columns["source_no"] = F.coalesce(columns["source_no"], _extract_source_from_path())
    columns["delivery_date"] = F.coalesce(
        columns["delivery_date"], _extract_date_from_path()
    )
    return cast_columns(split_df.withColumns(columns).select(*columns), RAW_PLAY_FIELDS)
