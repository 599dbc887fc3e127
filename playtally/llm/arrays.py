"""NumPy helpers for ragged arrays, stored as a flat array plus the start ``offsets`` of its rows."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Multi-pass operations process this many rows at a time so that each chunk stays in the CPU cache.
_CACHE_CHUNK_ROWS = 1 << 14


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit keys and return them with their stable ``argsort`` indices.

    Sorting values is several times faster than ``argsort``, so each key's index is packed into its
    low bits. If that drops bits that affect the order, a cheap sort of the nearly sorted result
    corrects it.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 63, 0)
    order = np.empty_like(keys)
    for start in range(0, len(keys), _CACHE_CHUNK_ROWS):
        packed_keys = order[start : start + _CACHE_CHUNK_ROWS]
        np.right_shift(
            keys[start : start + _CACHE_CHUNK_ROWS], dropped_bits, out=packed_keys
        )
        packed_keys <<= index_bits
        packed_keys |= np.arange(start, start + len(packed_keys))
    order.sort()
    order &= (1 << index_bits) - 1
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] >= sorted_keys[:-1]).all():
        return sorted_keys, order
    fixup_order = np.argsort(sorted_keys, kind="stable")
    return sorted_keys[fixup_order], order[fixup_order]


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Compute a non-negative 63-bit hash of each row of the given 64-bit integer columns."""
    hashes = np.empty(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), _CACHE_CHUNK_ROWS):
        state = hashes[start : start + _CACHE_CHUNK_ROWS]
        state[:] = 1
        for column in columns:
            state += column[start : start + _CACHE_CHUNK_ROWS].view(np.uint64)
            for multiplier in _HASH_MULTIPLIERS:
                state *= multiplier
                state ^= state >> 31
        state >>= 1
    return hashes.view(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a non-negative 63-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
    return (hashes >> 1).view(np.int64)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    binary_array = combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    lists = combine_chunks(lists)
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts: ``codes`` are indices into ``dictionary``."""

    dictionary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.dictionary)[self.codes]

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Join the words at ``positions`` into one space-separated string per row."""
        return pc.binary_join(
            build_list_array(self.dictionary.take(self.codes[positions]), offsets), " "
        )


def split_words(texts: pa.Array | pa.ChunkedArray) -> EncodedWords:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_nonempty)[offsets],
    )
