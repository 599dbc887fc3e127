"""Compare Spark results with DuckDB's, regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.definitions import inline_shared_views
from playtally.sources.tables import TABLE_FIELDS, table_path


def run_sql(sql: str, data_dir: str, **results: pa.Table) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` and any ``results`` registered as views."""
    with duckdb.connect() as conn:
        for name, result in results.items():
            conn.register(name, result)
        for name in TABLE_FIELDS:
            if Path(table_path(data_dir, name)).exists():
                conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return conn.sql(inline_shared_views(sql)).to_arrow_table()


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table with naive UTC timestamps and no nullability constraints or metadata."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(list(zip(table.column_names, dtypes))))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        floats = [
            (value is None, value or 0)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return non_floats, floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    actual_table = _normalize_table(actual)
    expected_table = _normalize_table(expected)
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\nis not\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as row tuples, sorted with nulls last."""
    table = _normalize_table(data.select(list(columns)) if columns else data)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
