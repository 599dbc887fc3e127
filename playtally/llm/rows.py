"""Helpers for adding an operator's result columns to its input DataFrame.

A result column replaces an input column of the same name. All other columns pass through.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.llm import arrays
from playtally.operators.joins import join_dimensions
from playtally.operators.sizing import with_merge_hint
from playtally.session import apply_default_settings

# Text processing uses tens of bytes of memory per input byte, so slice Arrow batches to this size.
SLICE_BYTES = 2 << 20
# Spark's default 64 MB batches would be held both off-heap and in the Python worker.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}
# Per-row overhead added to the text size. This caps the number of rows in a slice.
BYTES_PER_ROW = 256
# Sentinel that makes documents with a null id sort last.
MAX_DOC_ID = (1 << 63) - 1


def document_sort_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))


def document_key() -> Column:
    """Build a key that identifies documents despite null or reused ids. Duplicate rows share it."""
    return F.concat_ws(":", "doc_id", F.hex(F.xxhash64("text")))


def left_join_results(
    df: DataFrame, join_key: Column, results: DataFrame, skewed: bool = False
) -> DataFrame:
    """Left-join ``results``, which must be unique on its ``key`` column.

    Per-document results grow with the corpus, so a shuffle join is used regardless of size. Set
    ``skewed`` if many rows may share a join key; hot keys are then detected and salted.
    """
    suffix = uuid.uuid4().hex[:8]
    aliases = {name: f"{name}_{suffix}" for name in results.columns}
    keyed = df.withColumn(aliases["key"], join_key)
    aliased_results = results.toDF(*aliases.values())
    if skewed:
        joined = join_dimensions(keyed, {aliases["key"]: aliased_results})
    else:
        joined = keyed.join(with_merge_hint(aliased_results), aliases["key"], "left")
    result_cols = {
        name: F.col(alias) for name, alias in aliases.items() if name != "key"
    }
    return joined.withColumns(result_cols).drop(*aliases.values())


def _slice_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    length_fn = (
        pc.list_value_length
        if pa.types.is_list(batch[column].type)
        else pc.binary_length
    )
    sizes = length_fn(batch[column]).fill_null(0).to_numpy() + BYTES_PER_ROW
    starts = arrays.find_run_starts(
        arrays.lengths_to_offsets(sizes)[:-1] // SLICE_BYTES
    )
    for start, length in zip(starts, np.diff(starts, append=batch.num_rows)):
        yield batch.slice(start, length)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray]],
    result_ddl: str,
    keep: Sequence[str] | None = None,
    sized_by: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns (default: all), then the ``result_ddl`` columns from ``compute``.

    Each ``compute`` call receives at most ``SLICE_BYTES`` of the ``sized_by`` column, plus one row.
    Applies ``BATCH_SETTINGS`` to the session unless it already sets an Arrow batch size limit.
    """
    apply_default_settings(df.sparkSession, BATCH_SETTINGS)
    result_schema = StructType.fromDDL(result_ddl)
    input_cols = df.columns
    passthrough_cols = [
        name
        for name in (input_cols if keep is None else keep)
        if name.lower() not in result_schema.names
    ]
    schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *result_schema]
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch.rename_columns(input_cols), sized_by):
                columns = [
                    *(batch_slice[name] for name in passthrough_cols),
                    *compute(batch_slice),
                ]
                yield pa.record_batch(columns, names=schema.names)

    # Use positional column names, since Spark would parse a dot in a name as nested field access.
    return df.toDF(*map(str, range(len(input_cols)))).mapInArrow(append_columns, schema)
