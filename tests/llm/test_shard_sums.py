"""Tests for summing values by key within a block and merging the sums into a stored shard."""

import numpy as np
import pytest

from playtally.llm import arrays, sharded_table
from playtally.llm.packets import KeySet


@pytest.mark.parametrize(
    "stored, sent", [(0, 0), (0, 1), (0, 50), (50, 0), (40_000, 50_000)]
)
def test_merges_sums_into_shard_without_sorting_it_again(stored, sent, monkeypatch):
    rng = np.random.default_rng(1)
    keys = KeySet(rng.integers(0, 200, (2, stored)))
    records = rng.integers(0, 200, (4, sent))
    counts = keys.reduce(np.ones(stored, np.int64))
    assert counts.tolist() == keys.counts().tolist()
    shard = np.array([*keys.keys, counts])
    expected = {(a, b): np.array([count, 0, 0]) for a, b, count in shard.T.tolist()}
    for a, b, *values in records.T.tolist():
        expected[a, b] = expected.get((a, b), 0) + np.array([0, *values])
    monkeypatch.delattr(arrays, "sort_with_order")
    actual = np.array(sharded_table.append_sums_by_key(shard, records, 2))
    assert sorted(actual.T.tolist()) == sorted(
        [*key, *sums] for key, sums in expected.items()
    )
    assert (np.diff(arrays.hash_columns(*actual[:2])) > 0).all()
