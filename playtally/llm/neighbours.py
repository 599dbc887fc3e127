"""Shared helpers for near-duplicate search: tiled pairwise comparison and connected components."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import arrays
from playtally.operators.graphs import find_connected_components
from playtally.operators.joins import join_dimensions
from playtally.operators.sizing import with_join_hint
from playtally.storage.scratch import materialize


def compare_in_tiles(
    entries: DataFrame,
    approx_count: int,
    tile_rows: int,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each pair of entries in the same ``bucket`` exactly once.

    ``approx_count`` estimates the number of entries. Small buckets are combined into cells. To
    handle skew, a cell with more than ``tile_rows`` entries is split into pieces by ``node``, and
    each pair of pieces forms a separate tile, so no task has to load an entire large bucket.
    ``compare(rows, starts, ends)`` must compare each row with the rows in its half-open range.
    """
    with_cell = entries.withColumn(
        "cell", F.pmod("bucket", 2 * approx_count // tile_rows + 1)
    )
    oversized_cells = materialize(
        with_cell.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("pieces"))
        .where("pieces > 1")
    )
    num_pieces = F.coalesce("pieces", F.lit(1))
    tiles = (
        join_dimensions(with_cell, {"cell": oversized_cells})
        .withColumn("piece", F.pmod(F.xxhash64("node"), num_pieces).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_pieces - 1)))
        .withColumns(
            {"low": F.least("piece", "other"), "high": F.greatest("piece", "other")}
        )
        .drop("pieces", "other")
    )

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        rows = tile.sort_by([("bucket", "ascending"), ("piece", "ascending")])
        offsets = np.append(
            arrays.find_run_starts(rows["bucket"].to_numpy()), rows.num_rows
        )
        buckets, (_, low, high) = arrays.offsets_to_row_indices(offsets), key
        ends = offsets[1:][buckets]
        if low == high:
            return compare(rows, np.arange(rows.num_rows) + 1, ends)
        is_low = rows["piece"].to_numpy() == low.as_py()
        high_starts = offsets[:-1] + arrays.row_sums(is_low, offsets)
        return compare(rows, np.where(is_low, high_starts[buckets], ends), ends)

    return tiles.groupBy("cell", "low", "high").applyInArrow(compare_tile, schema)


def find_local_roots(num_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given ``(left, right)`` edges.

    One edge from each row to its root yields the same components as the full edge list.
    """
    roots = np.arange(num_rows)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def assign_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column with the minimum ``first`` in each node's connected component."""
    joined = nodes.join(
        with_join_hint(find_connected_components(edges)), "node", "left"
    )
    with_root = materialize(joined.withColumn("root", F.coalesce("root", "node")))
    leaders = with_root.groupBy("root").agg(F.min("first").alias("leader"))
    return materialize(
        join_dimensions(with_root, {"root": materialize(leaders)}).drop("root")
    )
