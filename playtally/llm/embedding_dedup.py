"""Find near-duplicate vectors with random-hyperplane LSH (Charikar, 2002) and exact cosine similarity.

A random hyperplane separates two vectors with probability angle / pi. Each hash table buckets the
vectors by which side of its hyperplanes they fall on, and vectors within a bucket are compared
exactly. A pair is counted only in the first table where it collides, so links can be counted without
materializing the full edge list.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm import arrays
from playtally.llm.neighbours import (
    compare_in_tiles,
    find_local_roots,
    assign_component_leaders,
)
from playtally.llm.rows import left_join_results, with_computed_columns
from playtally.llm.steps import store
from playtally.operators.joins import union_all
from playtally.operators.sizing import estimate_plan_bytes, with_join_hint
from playtally.storage.scratch import materialize

TILE_ROWS = 2048
# A matrix product over a bucket of this size costs less than the extra tables smaller buckets need.
BUCKET_ROWS = 512
MIN_PLANES = 4
# Every table shuffles all vectors, so tables run in passes of this many bytes (at least one table each).
PASS_BYTES = 1 << 30
# Quantisation scale for vectors and planes, which makes dot products exact in any summation order.
STEPS = 1 << 16


@dataclass(frozen=True)
class Hyperplanes:
    """``tables`` sets of ``planes`` random hyperplanes, for vectors of any dimension."""

    tables: int
    planes: int
    seed: int

    @classmethod
    def for_recall(
        cls, num_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "Hyperplanes":
        """Choose enough planes to keep buckets small and enough tables to meet ``miss_rate``."""
        num_planes = max(
            math.ceil(math.log2(max(num_vectors, 1) / BUCKET_ROWS)), MIN_PLANES
        )
        table_miss_rate = 1 - (1 - math.acos(threshold) / math.pi) ** num_planes
        num_tables = math.log(miss_rate) / math.log(max(table_miss_rate, miss_rate))
        return cls(math.ceil(num_tables), num_planes, seed)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each hash table."""
        num_vectors, dim = vectors.shape
        shape = (dim, self.tables * self.planes)
        normals = np.rint(
            np.random.default_rng([self.seed, dim]).normal(0, STEPS, shape)
        )
        sign_bits = np.rint(_rescale_vectors(vectors) * STEPS) @ normals > 0
        signatures = sign_bits.reshape(-1, self.planes) @ (1 << np.arange(self.planes))
        table_keys = np.tile(np.arange(self.tables) + (dim << 32), num_vectors)
        return arrays.hash_columns(table_keys, signatures).reshape(
            num_vectors, self.tables
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    seed: int = 1,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, in double precision, is at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is missed with probability
    ``miss_rate``, and more similar pairs far less often. Vectors that are null, zero, or contain a
    null or non-finite value are never linked, nor are vectors of different dimensions. Duplicate
    rows count as separate vectors.

    Returns every row with ``n_links`` (number of directly linked rows), ``component_id`` (the
    smallest ``vec_id`` in its connected component, null if there is none) and ``kept`` (whether
    that is the row's own id).
    """
    keyed_vectors = vectors.select(
        _hash_vector().alias("key"), "embedding", "vec_id"
    ).dropna(subset="key")
    nodes = materialize(
        keyed_vectors.groupBy("key", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    num_nodes = nodes.count()
    hyperplanes = Hyperplanes.for_recall(num_nodes, threshold, miss_rate, seed)
    edges = _build_similarity_edges(nodes, num_nodes, hyperplanes, threshold, tile_rows)
    link_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    results = (
        assign_component_leaders(nodes.drop("embedding"), edges)
        .join(with_join_hint(link_counts), "node", "left")
        .selectExpr(
            "key", "copies - 1 + nvl(links, 0) AS n_links", "leader AS component_id"
        )
    )
    return (
        left_join_results(vectors, _hash_vector(), materialize(results), skewed=True)
        .withColumn("n_links", F.zeroifnull("n_links"))
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _hash_vector() -> Column:
    """Return a 128-bit hash of ``embedding``, or null for a zero or invalid vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    hashes = (F.hex(F.xxhash64(F.lit(salt), "embedding")) for salt in range(2))
    return F.when(is_valid, F.concat_ws(":", *hashes))


def _build_similarity_edges(
    nodes: DataFrame,
    num_nodes: int,
    hyperplanes: Hyperplanes,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Return a row per tile and linked vector, with its ``links`` count and an edge to its local root."""
    bucketed = materialize(
        with_computed_columns(
            nodes.select("node", "copies", "embedding"),
            partial(_assign_buckets, hyperplanes),
            "buckets array<bigint>",
            sized_by="embedding",
        )
    )
    compare = partial(_compare_tile, hyperplanes, threshold)
    schema = "source bigint, target bigint, links bigint"
    tables_per_pass = max(PASS_BYTES // max(estimate_plan_bytes(nodes), 1), 1)
    pass_results = []
    for first_table in range(0, hyperplanes.tables, tables_per_pass):
        table_ids = range(
            first_table, min(first_table + tables_per_pass, hyperplanes.tables)
        )
        entries = bucketed.withColumn(
            "table", F.explode(F.lit(list(table_ids)))
        ).select(
            "node",
            "copies",
            "embedding",
            "table",
            F.get("buckets", "table").alias("bucket"),
        )
        edges = compare_in_tiles(
            entries, num_nodes * len(table_ids), tile_rows, compare, schema
        )
        pass_results.append(store(edges))
    return union_all(pass_results)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector losslessly by a power of two, so that its largest magnitude is near 1."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = arrays.flatten_lists(embeddings)[0].to_numpy()
    return values.astype(np.float64).reshape(len(embeddings), -1)


def _assign_buckets(hyperplanes: Hyperplanes, batch: pa.RecordBatch) -> list[pa.Array]:
    dims = np.diff(arrays.flatten_lists(batch["embedding"])[1])
    buckets = np.zeros((len(dims), hyperplanes.tables), np.int64)
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        for rows in np.array_split(indices, len(indices) // TILE_ROWS + 1):
            buckets[rows] = hyperplanes.buckets(
                _to_matrix(batch["embedding"].take(rows))
            )
    return [
        arrays.build_list_array(
            buckets.ravel(), np.arange(len(dims) + 1) * hyperplanes.tables
        )
    ]


def _find_new_pairs(
    hyperplanes: Hyperplanes, threshold: float, bucket: pa.Table, starts: np.ndarray
) -> np.ndarray:
    """Return the similar pairs in a bucket that did not collide in an earlier table.

    Row ``i`` is compared with the rows from ``starts[i]`` onwards.
    """
    vectors = _rescale_vectors(_to_matrix(bucket["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    num_queries = np.count_nonzero(starts < len(starts))
    offset = starts[0]
    similarities = (
        vectors[:num_queries]
        @ vectors[offset:].T
        / np.outer(norms[:num_queries], norms[offset:])
    )
    in_range = np.arange(offset, len(starts)) >= starts[:num_queries, None]
    pairs = np.vstack(np.nonzero((similarities >= threshold) & in_range)) + [
        [0],
        [offset],
    ]
    if pairs.size:
        for earlier_buckets in hyperplanes.buckets(vectors).T[
            : bucket["table"][0].as_py()
        ]:
            pairs = pairs.compress(
                earlier_buckets[pairs[0]] != earlier_buckets[pairs[1]], axis=1
            )
    return pairs


def _compare_tile(
    hyperplanes: Hyperplanes,
    threshold: float,
    rows: pa.Table,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    pairs = []
    for offset in arrays.find_run_starts(ends):
        bucket = rows[offset : ends[offset]]
        local_starts = starts[offset : ends[offset]] - offset
        pairs.append(
            offset + _find_new_pairs(hyperplanes, threshold, bucket, local_starts)
        )
    left, right = np.hstack(pairs)
    nodes = rows["node"].to_numpy()
    copy_counts = rows["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    roots = nodes[find_local_roots(len(nodes), left, right)]
    return pa.table({"source": nodes, "target": roots, "links": link_counts}).filter(
        link_counts > 0
    )
