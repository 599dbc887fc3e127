"""Parsing for CSV files stored as a table of lines: ``path``, ``line_no``, ``line``.

A file's header is its lowest-numbered line, and all remaining non-empty lines are records.
Headers are extracted by aggregation and joined back, so a large file can be parsed in parallel.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from playtally.functions.csv_text import (
    field_value,
    parse_header,
    find_missing_columns,
    split_fields,
)
from playtally.functions.parsing import with_pushdown_barrier, parse_as_type
from playtally.operators.joins import join_dimensions
from playtally.operators.sizing import materialize_for_sizing
from playtally.schemas import PLAY_FIELDS, SONG_FIELDS, USER_FIELDS, Fields
from playtally.storage.scratch import materialize

log = logging.getLogger(__name__)

# A column is inferred as the first type here that covers the narrowest type of each of its values.
# A year, such as 2024, parses as both a number and a timestamp.
INFERRED_TYPES = {
    "int": ["year", "int"],
    "bigint": ["year", "int", "bigint"],
    "double": ["year", "int", "bigint", "double"],
    "boolean": ["boolean"],
    "date": ["date"],
    "timestamp": ["year", "date", "timestamp"],
}
INT_RANGE = (-(2**31), 2**31 - 1)


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the header line number (``header_no``) and column ``names`` for each ``path``.

    The maximum header position is found from line numbers alone, so no text beyond it is read.
    """
    header_no = F.min("line_no").alias("header_no")
    (max_header_no,) = (
        lines.groupBy("path").agg(header_no).agg(F.max("header_no")).first()
    )
    names = parse_header(F.min_by("line", "line_no")).alias("names")
    candidate_lines = lines.where(F.col("line_no") <= max_header_no)
    return materialize_for_sizing(candidate_lines.groupBy("path").agg(header_no, names))


def _split_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner-join records to ``headers`` on ``path`` and split each into a ``fields`` array."""
    non_empty_lines = lines.where("line != ''")
    return (
        join_dimensions(non_empty_lines, {"path": headers}, "inner", profile=lines)
        .where("line_no > header_no")
        .withColumn("fields", with_pushdown_barrier(split_fields(F.col("line"))))
    )


def header_error_expr(fields: Fields, exact: bool = False) -> Column:
    """Build an expression giving the validation error for header ``names``, or null if valid."""
    required_cols = F.lit(list(fields))
    header_cols = F.col("names")
    missing_cols = find_missing_columns(required_cols, header_cols)
    error = F.when(
        F.size(missing_cols) > 0,
        F.concat(F.lit("no "), F.array_join(missing_cols, ", ")),
    )
    return (
        error.when(header_cols != required_cols, "columns are added or moved")
        if exact
        else error
    )


def extract_text_fields(
    lines: DataFrame, fields: Fields, exact_header: bool
) -> DataFrame:
    """Extract ``path`` and ``fields`` as strings, resolving positions from each file's header.

    A file is skipped with a warning if it is missing a field or, with ``exact_header``, if its
    header does not match ``fields`` exactly.
    """
    headers = extract_file_headers(lines).withColumn(
        "problem", header_error_expr(fields, exact_header)
    )
    for file in headers.select("path", "problem").dropna().toLocalIterator():
        log.warning("skipping %s: %s", file.path, file.problem)
    positions = {
        f"{name}_place": F.array_position("names", name).cast("int") for name in fields
    }
    valid_headers = (
        headers.where("problem IS NULL").withColumns(positions).drop("names", "problem")
    )
    records = _split_records(lines, valid_headers).select(
        "path",
        *(F.try_element_at("fields", f"{name}_place").alias(name) for name in fields),
    )
    return records.withColumns({name: field_value(F.col(name)) for name in fields})


def cast_columns(df: DataFrame, fields: Fields) -> DataFrame:
    """Cast string columns to their declared types. Invalid values become null; rows are kept."""
    return df.withColumns(
        {name: parse_as_type(name, data_type) for name, data_type in fields.items()}
    )


def parse_users(lines: DataFrame) -> DataFrame:
    return cast_columns(
        extract_text_fields(lines, USER_FIELDS, exact_header=True), USER_FIELDS
    )


def parse_songs(lines: DataFrame) -> DataFrame:
    return cast_columns(
        extract_text_fields(lines, SONG_FIELDS, exact_header=True), SONG_FIELDS
    )


def parse_play_lines(lines: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return typed plays and the count of unparseable values per column, in a single pass."""
    raw_plays = extract_text_fields(lines, PLAY_FIELDS, exact_header=False)
    typed_plays = cast_columns(
        raw_plays.withColumn("text", F.struct(*PLAY_FIELDS)), PLAY_FIELDS
    )
    parse_errors = Observation()
    count_exprs = [
        f"count_if(text.{n} IS NOT NULL AND {n} IS NULL) AS {n}" for n in PLAY_FIELDS
    ]
    plays = materialize(
        typed_plays.observe(parse_errors, *map(F.expr, count_exprs)).drop("text")
    )
    for name, count in parse_errors.get.items():
        if count:
            log.warning("%d values of %s could not be read", count, name)
    return plays, parse_errors.get


def _infer_narrowest_type(column: str) -> Column:
    def can_parse_as(data_type: str) -> Column:
        return parse_as_type(column, data_type).isNotNull()

    is_int = parse_as_type(column, "bigint").between(*INT_RANGE)
    int_type = F.when(can_parse_as("timestamp"), "year").otherwise("int")
    numeric_type = (
        F.when(is_int, int_type)
        .when(can_parse_as("bigint"), "bigint")
        .otherwise("double")
    )
    return (
        F.when(can_parse_as("double"), numeric_type)
        .when(
            can_parse_as("timestamp"),
            F.when(can_parse_as("date"), "date").otherwise("timestamp"),
        )
        .when(can_parse_as("boolean"), "boolean")
        .otherwise("string")
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Return the position, name, non-null count and inferred type of each column in each file."""
    headers = extract_file_headers(lines)
    values = (
        _split_records(lines, headers.drop("names"))
        .select("path", F.posexplode("fields").alias("place", "field"))
        .select(
            "path",
            "place",
            with_pushdown_barrier(field_value(F.col("field"))).alias("value"),
        )
        .dropna(subset="value")
    )
    column_stats = (
        values.groupBy("path", "place", _infer_narrowest_type("value").alias("kind"))
        .count()
        .groupBy("path", "place")
        .agg(F.sum("count").alias("filled"), F.collect_list("kind").alias("kinds"))
    )
    candidate_types = [
        F.when(
            F.array_size(F.array_except("kinds", F.lit(compatible_types))) == 0,
            data_type,
        )
        for data_type, compatible_types in INFERRED_TYPES.items()
    ]
    columns = headers.select(
        "path", F.posexplode("names").alias("place", "column_name")
    )
    return columns.join(column_stats, ["path", "place"], "left").select(
        "path",
        (F.col("place") + 1).alias("position"),
        "column_name",
        F.coalesce("filled", F.lit(0)).alias("filled"),
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
    )
