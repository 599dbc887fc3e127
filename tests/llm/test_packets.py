"""Tests for the array helpers, packets and checkpoints shared by the operators."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from playtally.llm import arrays, packets
from playtally.llm.packets import KeySet, ReceivedPackets
from playtally.llm.steps import store, stored
from tests.llm.corpora import documents, make_edge_case_documents

INT64 = st.integers(-(2**63), 2**63 - 1)


@given(st.lists(st.integers(0, 9) | st.integers(2**63 - 9, 2**63 - 1)))
def test_sort_with_order_matches_stable_argsort(keys):
    sorted_keys, order = arrays.sort_with_order(np.array(keys, np.int64))
    assert list(zip(sorted_keys, order)) == sorted(zip(keys, range(len(keys))))


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = arrays.merge_spans(starts, starts + lengths)
    covered = sorted(set(arrays.concat_ranges(starts, lengths)))
    assert (
        arrays.concat_ranges(merged_starts, merged_ends - merged_starts).tolist()
        == covered
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@given(st.lists(st.none() | st.text("aé \t\n\v\f\r\x1c\x85\N{NO-BREAK SPACE}")))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words = arrays.split_words(pa.array(texts, pa.string()))
    joined = words.joined(np.arange(len(words.codes)), words.offsets).to_pylist()
    assert joined == [
        b" ".join((text or "").encode().split()).decode() for text in texts
    ]


@given(st.lists(st.tuples(INT64, st.integers(0, 300), st.just(0))))
def test_packet_serialization_round_trip(records):
    matrix = np.array(records, np.int64).reshape(-1, 3).T
    assert (
        ReceivedPackets(packets.make_self_packet(matrix, 7), 3).records.tolist()
        == matrix.tolist()
    )


def test_mixed_compressed_and_uncompressed_packets_are_decoded_in_order():
    rng = np.random.default_rng(1)
    sizes = [3, 5000, 1, 2000]
    batches = [
        rng.integers([[-(2**63)], [0], [0]], [[2**63 - 1], [300], [1]], (3, n))
        for n in sizes
    ]
    rows = [
        packets.make_packets(b, np.array([0, b.shape[1]]), [7], i)
        for i, b in enumerate(batches)
    ]
    assert [
        row["payload"][0].as_py()[0] == packets.UNCOMPRESSED_MARKER for row in rows
    ] == [True, False] * 2
    assert (
        ReceivedPackets(pa.concat_tables(rows[::-1]), 3).records == np.hstack(batches)
    ).all()


def test_hot_key_is_preaggregated_and_shards_are_balanced():
    keys = KeySet(np.append(np.zeros(50_000, np.int64), np.arange(100_000))[None])
    packet_table = keys.packets(0, 10, keys.counts())
    shards = [
        ReceivedPackets(packet_table.slice(i, 1), 2).records
        for i in range(packet_table.num_rows)
    ]
    assert all(9500 < records.shape[1] < 10_500 for records in shards)
    assert Counter(np.hstack(shards)[1].tolist()) == {1: 99_999, 50_001: 1}


def test_stored_blocks_are_grouped_without_another_shuffle(spark, capsys):
    blocks_df = store(
        packets.assign_blocks(documents(spark, make_edge_case_documents()), 5), parts=5
    )
    sizes_df = packets.apply_per_part(
        blocks_df, lambda _, rows: pa.table({"n": [len(rows)]}), "n bigint"
    )
    sizes_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sum(row.n for row in sizes_df.collect()) == len(make_edge_case_documents())
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_temporary_checkpoint_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with stored(spark.range(3)) as df:
        checkpoint_path = Path(urlparse(df.inputFiles()[0]).path).parent
        assert checkpoint_path.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not checkpoint_path.exists() and checkpoint_path.parent.exists()
