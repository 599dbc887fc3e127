"""Remove long byte strings that occur more than once, using run-length suffix indexes.

Candidate duplicate passages are grouped into shards (see ``passages``). Near-duplicates are routed
to the same shard, making it repetitive enough for its Burrows-Wheeler transform to have long runs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.llm import arrays
from playtally.llm.passages import (
    MATCHES_SCHEMA,
    RoutingConfig,
    PassageShards,
    remove_matches,
)
from playtally.llm.run_length_index import RunLengthIndex

BLOCK_BYTES = 2 << 20
SHARD_BYTES = 512 << 10
PASSAGE_WINDOWS = 2048


class _ByteText:
    def __init__(self, texts: pa.ChunkedArray):
        self._data, self.offsets = arrays.to_byte_buffer(texts)

    def symbols(self) -> np.ndarray:
        return self._data

    def render(self, positions: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        return arrays.from_bytes(self._data[positions], offsets)


def deduplicate_byte_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove all occurrences of every duplicated substring of ``min_bytes`` UTF-8 bytes.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` as half-open byte ranges, and the ``kept`` bytes. ``kept`` is binary because a span
    may end mid-character. Occurrences may overlap or be in the same document, but never cross a
    document boundary. Null text is treated as empty. Ids are ignored when matching, so a repeated
    row counts as a duplicate like any other.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")

    def find_matches(shards: PassageShards) -> DataFrame:
        grouped = shards.passages.groupBy("shard")
        return grouped.applyInArrow(
            lambda shard: _find_long_matches(shard, min_bytes), MATCHES_SCHEMA
        )

    anchor_length = min_bytes // 2
    routing = RoutingConfig(
        _ByteText, min_bytes, anchor_length, PASSAGE_WINDOWS, block_bytes, shard_bytes
    )
    return remove_matches(docs, routing, find_matches).withColumnRenamed(
        "size", "n_bytes"
    )


def _find_long_matches(shard: pa.Table, min_bytes: int) -> pa.Table:
    data, offsets = arrays.to_byte_buffer(shard["content"])
    row_indices = arrays.offsets_to_row_indices(offsets)
    positions = np.arange(len(data))
    match_ends = positions + RunLengthIndex(data, offsets).matching_statistics()
    # Identical passages are indexed only once, so extend their matches to the end of the passage.
    match_ends = np.where(
        shard["copies"].to_numpy()[row_indices] > 1,
        offsets[1:][row_indices],
        match_ends,
    )
    starts = arrays.find_run_starts(row_indices, match_ends)
    starts = starts[match_ends[starts] - starts >= min_bytes]
    row_indices = row_indices[starts]
    return pa.table(
        {
            "passage": shard["passage"].take(row_indices),
            "start": starts - offsets[row_indices],
            "end": match_ends[starts] - offsets[row_indices],
            "after": pa.nulls(len(row_indices), pa.int64()),
        }
    )
