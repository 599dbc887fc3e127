"""Near-duplicate detection with SimHash, comparing 64 fingerprints at a time using bit planes.

If the 64 bits are split into more blocks than the Hamming radius, two near-duplicate fingerprints
match on all but at most ``radius`` blocks (Manku, Jain and Das Sarma, 2007). Only those candidate
pairs are compared, with no false negatives. Fingerprints are deduplicated before comparison.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import arrays
from playtally.llm.neighbours import (
    compare_in_tiles,
    find_local_roots,
    assign_component_leaders,
)
from playtally.llm.rows import document_key, document_sort_key, with_computed_columns
from playtally.operators.joins import join_dimensions
from playtally.operators.sizing import with_merge_hint
from playtally.storage.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
TILE_ROWS = 2048
# Bit planes to process before pruning the blocks in which every distance exceeds the radius.
PLANES_PER_CHECK = 8
_ALL_LANES_MASK = np.uint64((1 << FINGERPRINT_BITS) - 1)


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes."""
    words = arrays.split_words(pc.ascii_lower(texts))
    delimited_words = pc.binary_join_element_wise(words.dictionary, "", " ").take(
        words.codes
    )
    data, byte_offsets = arrays.to_byte_buffer(delimited_words)
    widths = np.minimum(np.diff(words.offsets), shingle_words)
    counts = np.diff(words.offsets) - widths + (widths > 0)
    first_words = arrays.concat_ranges(words.offsets[:-1], counts)
    starts = byte_offsets[first_words]
    ends = byte_offsets[first_words + np.repeat(widths, counts)] - 1
    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    hash_iter = (
        digest(buffer[start:end], HASH_SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    hashes = np.fromiter(hash_iter, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
    # Count votes per text and byte value first, then expand them into per-bit counts.
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.T
    ]
    majority = 2 * np.hstack(votes) > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into bit planes: lane ``n`` of ``planes[b, w]`` is bit b of value 64 w + n."""
    padded = np.pad(values, (0, -len(values) % FINGERPRINT_BITS))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def find_pairs_within_radius(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find all ``(i, j)`` with ``starts[i] <= j < ends[i]`` within Hamming distance ``radius``.

    Each value is compared with a block of 64 others at once. Distances accumulate in bit-sliced
    counters, one word per binary digit, initialised to overflow as soon as the radius is exceeded.
    """
    planes = to_bit_planes(values)
    block_counts = np.where(
        ends > starts,
        (ends - 1) // FINGERPRINT_BITS - starts // FINGERPRINT_BITS + 1,
        0,
    )
    rows = np.repeat(np.arange(len(values)), block_counts)
    blocks = arrays.concat_ranges(starts // FINGERPRINT_BITS, block_counts)
    lanes_before = np.maximum(starts[rows] - blocks * FINGERPRINT_BITS, 0).astype(
        np.uint64
    )
    lanes_after = np.maximum((blocks + 1) * FINGERPRINT_BITS - ends[rows], 0).astype(
        np.uint64
    )
    active_lanes = (_ALL_LANES_MASK << lanes_before) & (_ALL_LANES_MASK >> lanes_after)
    num_digits = max(radius.bit_length(), 1)
    counters = [
        active_lanes * np.uint64(~radius >> digit & 1) for digit in range(num_digits)
    ]
    for first_plane in range(0, FINGERPRINT_BITS, PLANES_PER_CHECK):
        queries = values[rows]
        for bit in range(first_plane, first_plane + PLANES_PER_CHECK, 2):
            a, b = (
                planes[n][blocks] ^ (-(queries >> n & 1)).view(np.uint64)
                for n in (bit, bit + 1)
            )
            # A carry-save adder adds two planes to the lowest digit in one step.
            carry = a & b | (a ^ b) & counters[0]
            counters[0] ^= a ^ b
            for digit in range(1, num_digits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            active_lanes &= ~carry
        remaining = np.flatnonzero(active_lanes)
        rows, blocks, active_lanes, *counters = (
            x[remaining] for x in (rows, blocks, active_lanes, *counters)
        )
        if not len(remaining):
            break
    lanes = np.flatnonzero(
        np.unpackbits(active_lanes.view(np.uint8), bitorder="little")
    )
    return (
        rows[lanes // FINGERPRINT_BITS],
        blocks[lanes // FINGERPRINT_BITS] * FINGERPRINT_BITS + lanes % FINGERPRINT_BITS,
    )


def build_table_masks(
    radius: int, num_fingerprints: int, bucket_rows: int
) -> list[int]:
    """Build bit masks such that fingerprints within the radius match under at least one mask.

    More blocks produce more and longer masks. Uses the fewest blocks that keep the bucket size
    near ``bucket_rows`` for ``num_fingerprints`` fingerprints.
    """
    num_blocks = radius + 1
    while (
        num_fingerprints >> (FINGERPRINT_BITS * (num_blocks - radius) // num_blocks)
        > bucket_rows
        and num_blocks < 2 * radius
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    table_masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(table_masks, np.uint64).view(np.int64).tolist()


def _build_tile_edges(
    radius: int, rows: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    nodes = rows["node"].to_numpy()
    roots = nodes[
        find_local_roots(
            len(nodes), *find_pairs_within_radius(nodes, starts, ends, radius)
        )
    ]
    return pa.table({"source": nodes, "target": roots}).filter(nodes != roots)


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key``, fingerprint (as ``node``) and component ``leader``."""
    fingerprints = materialize(
        with_computed_columns(
            docs.select("doc_id", document_key().alias("key"), "text"),
            lambda batch: [compute_fingerprints(batch["text"], shingle_words)],
            "node bigint",
            keep=["doc_id", "key"],
        )
    )
    first_doc = F.min(
        F.struct(document_sort_key().alias("order"), "key", "doc_id")
    ).alias("first")
    nodes = materialize(fingerprints.groupBy("node").agg(first_doc))
    num_nodes = nodes.count()
    masks = build_table_masks(radius, num_nodes, tile_rows // 2)
    buckets = F.array(
        *(F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks)
    )
    entries = nodes.select("node", F.explode(buckets).alias("bucket"))
    build_edges = partial(_build_tile_edges, radius)
    edge_schema = "source bigint, target bigint"
    edges = compare_in_tiles(
        entries, num_nodes * len(masks), tile_rows, build_edges, edge_schema
    )
    return join_dimensions(
        fingerprints, {"node": assign_component_leaders(nodes, edges).drop("first")}
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Group documents into connected components of fingerprints at most ``radius`` bits apart.

    Shingles are ``shingle_words`` consecutive ASCII-lowercased words, or all the words of a
    shorter text. Null or blank text has fingerprint 0, which is matched like any other. Returns one
    row per input row: ``doc_id``, ``fingerprint`` as 16 hex digits and ``component_id``, the
    smallest id in the group, which is null only if all of the group's ids are null.
    """
    return _group_by_fingerprint(docs, shingle_words, radius, tile_rows).select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Keep one full row, with the smallest id, per group from ``find_near_duplicate_groups``."""
    grouped = _group_by_fingerprint(docs, shingle_words, radius, tile_rows)
    leaders = materialize(grouped.where("key = leader.key").select("key"))
    return (
        docs.select(F.struct("*").alias("row"), document_key().alias("key"))
        .join(with_merge_hint(leaders), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
