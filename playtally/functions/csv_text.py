"""Parse CSV lines with an unknown number of fields, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'
_BYTE_ORDER_MARK = "^\ufeff"


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Unquote the ones you need with ``field_value``."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), raw_fields).otherwise(F.split(line, ","))


def field_value(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Empty fields become null."""
    unquoted = F.regexp_replace(field, r'^"|"\z|"(")', "$1")
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), unquoted).otherwise(field)
    )


def parse_header(header: Column) -> Column:
    """Parse a header into column names. Empty names are null; a null header gives an empty array."""
    names = F.transform(
        split_fields(F.regexp_replace(header, _BYTE_ORDER_MARK, "")), field_value
    )
    return F.coalesce(names, F.array())


def find_missing_columns(required_cols: Column, header_cols: Column) -> Column:
    """Return the sorted names of required columns that are missing from the header."""
    return F.sort_array(F.array_except(required_cols, header_cols))
