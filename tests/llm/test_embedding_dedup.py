"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm.embedding_dedup import Hyperplanes, find_near_duplicate_vectors
from tests.compare import to_sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import sort_rows, compute_component_ids

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_embeddings_df(spark, rows):
    ids, embeddings = zip(*rows)
    columns = [pa.array(ids, pa.int64()), pa.array(embeddings, pa.list_(pa.float64()))]
    return spark.createDataFrame(pa.table(columns, names=["vec_id", "embedding"]))


def rotate_vector(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("tile_rows", [2048, 40])
def test_link_counts_and_components_match_brute_force(awkward_spark, tile_rows):
    rng = np.random.default_rng(1)
    base_vectors = list(rng.normal(size=(200, 32)))
    chain = [base_vectors[0]]
    for _ in range(30):
        chain.append(rotate_vector(rng, chain[-1], 0.93))
    cluster = [
        rotate_vector(rng, base_vectors[1], rng.uniform(0.94, 1)) for _ in range(120)
    ]
    near_threshold = [
        rotate_vector(rng, v, 0.9 + (-1) ** n * 1e-9)
        for n, v in enumerate(base_vectors[2:60])
    ]
    matrix = rng.permutation(
        [*base_vectors, *chain, *cluster, *near_threshold, *[cluster[0]] * 50]
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = compute_component_ids(
        range(len(normalized)), zip(*np.nonzero(adjacency))
    )
    embeddings_df = make_embeddings_df(awkward_spark, enumerate(matrix.tolist()))
    result = find_near_duplicate_vectors(
        embeddings_df, miss_rate=1e-6, tile_rows=tile_rows
    )
    assert to_sorted_tuples(result, *COLUMNS) == [
        (n, adjacency[n].sum(), component_id, n == component_id)
        for n, component_id in enumerate(component_ids)
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    similar_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, -0.0]),
        (21, [1e300, 1.0]),
        (None, [1e-300, 0.0]),
    ]
    unmatched_rows = [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0])]
    embeddings_df = corpora.with_conflicting_columns(
        make_embeddings_df(
            spark, [*enumerate(invalid_vectors), *similar_rows, *unmatched_rows]
        )
    )
    result = find_near_duplicate_vectors(embeddings_df).toArrow()
    expected_singletons = [
        (n, 0, n, True) for n in (*range(len(invalid_vectors)), 22, 23)
    ]
    expected_duplicates = [(n, 3, 20, n == 20) for n, _ in similar_rows]
    assert to_sorted_tuples(result, *COLUMNS) == sort_rows(
        expected_singletons + expected_duplicates
    )
    assert corpora.conflicting_columns_preserved(result)


@pytest.mark.parametrize("count", [1000, 10**6, 10**9])
def test_recall_at_threshold_holds_across_corpus_sizes(count):
    rng = np.random.default_rng(2)
    left = rng.normal(size=(2000, 64))
    right = np.array([rotate_vector(rng, vector, 0.9) for vector in left])
    hyperplanes = Hyperplanes.for_recall(count, 0.9, miss_rate=0.01, seed=1)
    shares_bucket = (hyperplanes.buckets(left) == hyperplanes.buckets(right)).any(
        axis=1
    )
    assert shares_bucket.mean() > 0.98
