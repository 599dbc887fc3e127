"""Partition the search for duplicate windows into small, independent shards.

Matching every document against every shard's index would be quadratic in the corpus size. Instead,
each window gets a *route*, a partition key based only on its content, to co-locate equal windows:

1. A window with a unique anchor cannot be a duplicate and needs no route.
2. Otherwise its route is the anchor's first location in the corpus. The windows of a copied span
   therefore share a route and are shuffled together as one *passage*.
3. A *hot* anchor, as in boilerplate, would cause partition skew. Its windows are routed by the
   first location of the full window instead.

No duplicates are missed: a hash collision only adds a passage with no matches. Identical passages
are searched once. The caller's per-shard index determines what counts as a match.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import arrays, packets
from playtally.llm.anchors import find_anchor_runs, hash_windows
from playtally.llm.packets import (
    SELF_SENDER_ID,
    KeySet,
    ReceivedPackets,
    make_self_packet,
    apply_per_part,
    cogroup_per_part,
)
from playtally.llm.rows import MAX_DOC_ID
from playtally.llm.steps import store, stored
from playtally.operators.joins import join_dimensions

# One row per block and distinct passage, with the start offset and document id of each occurrence.
OCCURRENCES_SCHEMA = "part int, route bigint, content binary, starts array<bigint>, holders array<bigint>"
# A match applies to documents with an id greater than ``after``, or to all if ``after`` is null.
MATCHES_SCHEMA = "passage binary, start bigint, end bigint, after bigint"


class TokenizedText(Protocol):
    """A block's documents, tokenized into symbols (words or bytes)."""

    offsets: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return an integer id for each symbol, consistent across blocks."""

    def render(self, positions: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        """Reconstruct texts from the symbols at ``positions``."""


@dataclass(frozen=True)
class RoutingConfig:
    """Windowing and partitioning settings. Only ``text`` and ``window`` affect results."""

    text: Callable[[pa.ChunkedArray], TokenizedText]
    window: int
    anchor: int
    # Maximum windows per passage; also the granularity of corpus locations.
    stretch: int
    block_bytes: int
    shard_bytes: int
    crowd: int = 64


class PassageShards(NamedTuple):
    """Distinct passages: ``shard``, ``passage``, ``content``, ``copies``, ``first``, ``last``.

    ``first`` and ``last`` are the minimum and maximum ids of the documents containing the passage.
    """

    passages: DataFrame
    content_bytes: int


def remove_matches(
    docs: DataFrame,
    routing: RoutingConfig,
    search: Callable[[PassageShards], DataFrame],
) -> DataFrame:
    """Remove from each document the passage spans ``search`` returns as ``MATCHES_SCHEMA`` rows.

    Returns one row per input row: ``doc_id``, ``size`` and ``n_removed`` in symbols, the removed
    ``spans`` as merged half-open ranges, and the remaining content in ``kept``.
    """
    num_blocks = packets.get_num_partitions(
        packets.count_text_bytes(docs), routing.block_bytes
    )
    blocks = store(packets.assign_blocks(docs, num_blocks), num_blocks)
    # Only a fraction of the symbols start an anchor, so fewer shards than blocks are needed.
    num_key_shards = packets.get_num_partitions(num_blocks, 4)
    anchors = _count_keys(
        apply_per_part(blocks, partial(_emit_anchors, routing, num_key_shards))
    )
    with stored(
        cogroup_per_part(blocks, anchors, partial(_find_shared_runs, routing)),
        num_blocks,
    ) as runs:
        hot_windows = cogroup_per_part(
            blocks, runs, partial(_emit_hot_anchor_windows, routing, num_key_shards)
        )
        route_packets = runs.unionByName(_count_keys(hot_windows))
        passages = cogroup_per_part(
            blocks,
            route_packets,
            partial(_extract_passages, routing),
            OCCURRENCES_SCHEMA,
        )
        digest = F.expr("unhex(sha2(concat(binary(concat(route, ' ')), content), 224))")
        occurrences = store(passages.withColumn("passage", digest))
    matches = store(
        search(_into_shards(occurrences, routing.shard_bytes))
        .groupBy("passage")
        .agg(F.collect_list(F.struct("start", "end", "after")).alias("matches"))
    )
    positions = occurrences.select("part", "passage", "starts", "holders")
    matched = join_dimensions(positions, {"passage": matches}, "inner").drop("passage")
    schema = (
        "doc_id bigint, size bigint, n_removed bigint, "
        "spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return cogroup_per_part(
        blocks, matched, partial(_remove_matched_spans, routing), schema
    )


def _emit_keys(
    routing: RoutingConfig,
    shards: int,
    part: int,
    keys: np.ndarray,
    positions: np.ndarray,
) -> pa.Table:
    """Emit each distinct key with its count and first location in the block."""
    key_set = KeySet(keys[None])
    first_locations = key_set.reduce(
        part << 32 | positions // routing.stretch, np.minimum
    )
    return key_set.packets(part, shards, key_set.counts(), first_locations)


def _count_keys(key_packets: DataFrame) -> DataFrame:
    """Reply with each key's global count and, for duplicate keys, its first location."""

    def aggregate_shard(shard: int, shard_packets: pa.Table) -> pa.Table:
        received = ReceivedPackets(shard_packets, 3)
        key_set = KeySet(received.records[:1])
        counts = key_set.reduce(received.records[1])
        first_locations = key_set.reduce(received.records[2], np.minimum) * (counts > 1)
        return received.replies(
            key_set.spread(np.vstack([counts, first_locations])), shard
        )

    return apply_per_part(key_packets, aggregate_shard)


def _find_block_runs(routing: RoutingConfig, block: pa.Table) -> np.ndarray:
    text = routing.text(block["text"])
    return find_anchor_runs(
        text.symbols(), text.offsets, routing.window, routing.anchor
    )


def _emit_anchors(
    routing: RoutingConfig, shards: int, part: int, block: pa.Table
) -> pa.Table:
    starts, _, anchors = _find_block_runs(routing, block)
    return _emit_keys(routing, shards, part, anchors, starts)


def _find_shared_runs(
    routing: RoutingConfig, part: int, block: pa.Table, replies: pa.Table
) -> pa.Table:
    """Return runs with a repeated anchor: start, window count, hot flag, anchor if hot else route."""
    starts, windows, anchors = _find_block_runs(routing, block)
    counts, first_locations = KeySet(anchors[None]).spread(
        ReceivedPackets(replies, 2).records
    )
    is_hot = counts > routing.crowd
    runs = np.vstack(
        [starts, windows, is_hot, np.where(is_hot, anchors, first_locations)]
    )
    return make_self_packet(runs.compress(counts > 1, axis=1), part)


def _emit_hot_anchor_windows(
    routing: RoutingConfig, shards: int, part: int, block: pa.Table, own: pa.Table
) -> pa.Table:
    runs = ReceivedPackets(own, 4).records
    starts, windows, _, _ = runs.compress(runs[2], axis=1)
    hashes = hash_windows(
        routing.text(block["text"]).symbols(), starts, windows, routing.window
    )
    return _emit_keys(
        routing, shards, part, hashes, arrays.concat_ranges(starts, windows)
    )


def _merge_adjacent_runs(
    starts: np.ndarray, windows: np.ndarray, routes: np.ndarray
) -> np.ndarray:
    group_starts = arrays.find_run_starts(
        routes, starts - arrays.lengths_to_offsets(windows)[:-1]
    )
    return np.vstack(
        [
            starts[group_starts],
            np.add.reduceat(windows, group_starts),
            routes[group_starts],
        ]
    )


def _route_runs(
    routing: RoutingConfig, text: TokenizedText, known: pa.Table
) -> np.ndarray:
    """Return the start, window count and route of each maximal run of windows sharing a route."""
    is_local = pc.equal(known["sender"], SELF_SENDER_ID)
    runs = ReceivedPackets(known.filter(is_local), 4).records
    starts, windows, _, routes = runs.compress(runs[2] == 0, axis=1)
    non_hot_runs = _merge_adjacent_runs(starts, windows, routes)
    starts, windows, _, anchors = runs.compress(runs[2], axis=1)
    key_set = KeySet(
        hash_windows(text.symbols(), starts, windows, routing.window)[None]
    )
    counts, first_locations = ReceivedPackets(
        known.filter(pc.invert(is_local)), 2
    ).records
    anchors = key_set.reduce(np.repeat(anchors, windows), np.minimum)
    is_duplicate = key_set.spread(counts > 1)
    routes = key_set.spread(arrays.hash_columns(first_locations, anchors))[is_duplicate]
    starts = arrays.concat_ranges(starts, windows)[is_duplicate]
    return np.hstack(
        [non_hot_runs, _merge_adjacent_runs(starts, np.ones_like(starts), routes)]
    )


def _extract_passages(
    routing: RoutingConfig, part: int, block: pa.Table, known: pa.Table
) -> pa.Table:
    text = routing.text(block["text"])
    starts, windows, routes = _route_runs(routing, text, known)
    num_passages = -(-windows // routing.stretch)
    offsets_in_run = (
        arrays.concat_ranges(np.zeros_like(num_passages), num_passages)
        * routing.stretch
    )
    starts = np.repeat(starts, num_passages) + offsets_in_run
    lengths = (
        np.minimum(np.repeat(windows, num_passages) - offsets_in_run, routing.stretch)
        + routing.window
        - 1
    )
    rows = np.searchsorted(text.offsets, starts, "right") - 1
    passages = pa.table(
        {
            "part": np.full(len(starts), part, np.int32),
            "route": np.repeat(routes, num_passages),
            "content": text.render(
                arrays.concat_ranges(starts, lengths),
                arrays.lengths_to_offsets(lengths),
            ),
            "starts": starts,
            "holders": block["doc_id"].fill_null(MAX_DOC_ID).take(rows),
        }
    )
    grouped = passages.group_by(["part", "route", "content"], use_threads=False)
    aggregated = grouped.aggregate([("starts", "list"), ("holders", "list")])
    return aggregated.rename_columns(passages.column_names)


def _into_shards(occurrences: DataFrame, shard_bytes: int) -> PassageShards:
    content_bytes = occurrences.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    shard = F.pmod(
        F.xxhash64("route"), packets.get_num_partitions(content_bytes, shard_bytes)
    )
    distinct_passages = occurrences.groupBy(
        shard.alias("shard"), "passage", "content"
    ).agg(
        F.sum(F.size("starts")).alias("copies"),
        F.min(F.array_min("holders")).alias("first"),
        F.max(F.array_max("holders")).alias("last"),
    )
    return PassageShards(distinct_passages, content_bytes)


def _get_matched_spans(matched: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return block-relative starts and ends of the matches that apply to each passage occurrence."""
    positions, position_offsets = arrays.flatten_lists(matched["starts"])
    matches, match_offsets = arrays.flatten_lists(matched["matches"])
    rows = arrays.offsets_to_row_indices(position_offsets)
    match_counts = np.diff(match_offsets)[rows]
    matches = matches.take(arrays.concat_ranges(match_offsets[rows], match_counts))
    doc_ids = np.repeat(
        arrays.flatten_lists(matched["holders"])[0].to_numpy(), match_counts
    )
    is_applicable = pc.less(matches.field("after"), doc_ids).fill_null(True)
    positions = pc.filter(
        np.repeat(positions.to_numpy(), match_counts), is_applicable
    ).to_numpy()
    matches = matches.filter(is_applicable)
    return (
        positions + matches.field("start").to_numpy(),
        positions + matches.field("end").to_numpy(),
    )


def _remove_matched_spans(
    routing: RoutingConfig, _: int, block: pa.Table, matched: pa.Table
) -> pa.Table:
    text = routing.text(block["text"])
    starts, ends = _get_matched_spans(matched)
    # Pad each document by one position so spans do not merge across document boundaries.
    rows = np.searchsorted(text.offsets, starts, "right") - 1
    starts, ends = arrays.merge_spans(starts + rows, ends + rows)
    padded_offsets = text.offsets + np.arange(len(text.offsets))
    span_offsets = np.searchsorted(starts, padded_offsets)
    rows = arrays.offsets_to_row_indices(span_offsets)
    keep_mask = np.ones(text.offsets[-1], bool)
    keep_mask[arrays.concat_ranges(starts - rows, ends - starts)] = False
    sizes = np.diff(text.offsets)
    num_removed = arrays.row_sums(ends - starts, span_offsets)
    bounds = [starts - padded_offsets[rows], ends - padded_offsets[rows]]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "n_removed": num_removed,
            "spans": arrays.build_list_array(spans, span_offsets),
            "kept": text.render(
                np.flatnonzero(keep_mask),
                arrays.lengths_to_offsets(sizes - num_removed),
            ),
        }
    )
