"""Strict parsers for raw string columns. Malformed values become null and never fail a job.

Spark's casts alone are too permissive for a feed: they accept ``08:30`` as a time today and ``NaN``
or ``5d`` as numbers. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_CLOCK = r"\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_ZONED_TIME = rf"^{_YEAR}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_ZONE})\z"
_ISO_TIME = (
    rf"^\s*({_YEAR}(?:-\d\d){{0,2}})(?:(?<=-\d\d-\d\d)[ T]({_CLOCK})({_ZONE})?)?\s*\z"
)

# Accepted format for each type. Numbers may be padded with whitespace; dates and booleans may not.
_INTEGER = r"^\s*[+-]?\d+\s*\z"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z",
    "boolean": r"(?i)^(?:true|false)\z",
    "date": rf"^{_YEAR}-\d\d-\d\d\z",
}


def parse_as_type(column: str, data_type: str) -> Column:
    """Parse a string column as the given Spark data type."""
    if data_type == "string":
        return F.col(column)
    if data_type == "timestamp":
        return parse_iso_timestamp(column)
    return F.expr(
        f"if(`{column}` RLIKE r'{_PATTERNS_BY_TYPE[data_type]}', try_cast(`{column}` AS {data_type}), NULL)"
    )


def to_number(column: str) -> Column:
    """Parse a numeric string, with optional sign, decimal point and exponent, as a double."""
    return parse_as_type(column, "double")


def parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO timestamp, defaulting to UTC and to the minimum for missing trailing fields.

    This runs once per play, so common formats are checked first. Nearly all values look like
    ``2024-06-25 08:30:00``, which is detected with byte comparisons and needs no time zone. Complete
    timestamps with an offset are cast directly, and all others are first padded to the full format.
    """
    quoted_col = f"`{column}`"
    separators = " || ".join(
        f"substr(binary({quoted_col}), {pos}, 1)" for pos in (5, 8, 14, 17)
    )
    date_part, time_part, zone_part = (
        f"regexp_extract({quoted_col}, r'{_ISO_TIME}', {group})" for group in (1, 2, 3)
    )
    return F.expr(f"""CASE
        WHEN octet_length({quoted_col}) = 19 AND {separators} = binary('--::') AND {quoted_col} >= '0001'
            AND substr(binary({quoted_col}), 19) BETWEEN binary('0') AND binary('9')
            THEN timestamp_seconds(unix_timestamp(try_cast({quoted_col} AS timestamp_ntz)))
        WHEN {quoted_col} RLIKE r'{_ZONED_TIME}' THEN try_cast({quoted_col} AS timestamp_ltz)
        WHEN {quoted_col} RLIKE r'{_ISO_TIME}' THEN try_cast(
            rpad({date_part}, 10, '-01') || overlay('T00:00:00', {time_part}, 2) || overlay('Z', {zone_part}, 1)
            AS timestamp_ltz)
        END""")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters don't recompute it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which doubles
    the cost of parsing. A generator blocks this predicate pushdown.
    """
    return F.explode(F.array(value))
