"""Test SimHash grouping against brute-force pairwise Hamming distances."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from playtally.llm import queries, simhash
from tests.compare import to_sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    compute_component_ids,
    read_rows,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def expected_rows(rows, radius: int) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return sort_rows(
        zip(
            ids,
            (f"{bits:016x}" for bits in fingerprints),
            compute_component_ids(ids, edges),
        )
    )


def flip_random_bits(rng: random.Random, bits: int, count: int) -> int:
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_find_pairs_within_radius_matches_brute_force(radius):
    rng = random.Random(radius)
    centres = [0, rng.getrandbits(64), rng.getrandbits(64)]
    values = [
        flip_random_bits(rng, rng.choice(centres), rng.randrange(6)) for _ in range(300)
    ]
    starts, ends = np.array([[rng.randrange(301) for _ in values] for _ in range(2)])
    actual = simhash.find_pairs_within_radius(
        np.array(values, np.uint64).view(np.int64), starts, ends, radius
    )
    assert list(zip(*actual)) == [
        (a, b)
        for a in range(300)
        for b in range(starts[a], ends[a])
        if (values[a] ^ values[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize("count, tables", [(10**6, 4), (10**10, 10), (10**12, 20)])
def test_any_three_bits_are_excluded_by_at_least_one_mask(count, tables):
    masks = simhash.build_table_masks(3, count, 1024)
    assert len(masks) == tables
    for bits in combinations(range(64), 3):
        assert not all(mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize("radius, tile_rows", [(3, 2048), (3, 8), (1, 8)])
def test_groups_edge_case_documents_regardless_of_tile_size(
    awkward_spark, radius, tile_rows
):
    docs_df = corpora.with_conflicting_columns(
        documents(awkward_spark, make_edge_case_documents())
    )
    groups_df = simhash.find_near_duplicate_groups(
        docs_df, radius=radius, tile_rows=tile_rows
    )
    assert to_sorted_tuples(groups_df) == expected_rows(
        make_edge_case_documents(), radius
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = corpora.generate_text(random.Random(1), 2000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (7, None),
        (8, ""),
        *[(9, "twice")] * 2,
    ]
    docs_df = corpora.with_conflicting_columns(
        documents(spark, [*rows, (None, "no id")])
    )
    result = simhash.drop_near_duplicates(docs_df).toArrow()
    assert to_sorted_tuples(result, "doc_id", "text") == [
        rows[1],
        (7, None),
        (9, "twice"),
        (None, "no id"),
    ]
    assert (
        result.column_names == docs_df.columns
        and corpora.conflicting_columns_preserved(result)
    )


def test_simhash_query_matches_reference_for_all_documents(spark, small_tables):
    rows = read_rows(small_tables, "documents", "doc_id", "text")
    assert to_sorted_tuples(
        queries.simhash_near_dedup(spark, small_tables).drop("kept")
    ) == expected_rows(rows, 3)
