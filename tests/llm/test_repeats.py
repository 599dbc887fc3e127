"""Test word and byte span deduplication against brute-force sliding-window references."""

import hashlib
import math
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.llm import anchors, arrays, passages, queries, substring_dedup
from playtally.llm.run_length_index import RunLengthIndex, build_suffix_array
from playtally.llm.substring_dedup import SuffixAutomaton, deduplicate_word_spans
from playtally.llm.suffix_array_dedup import deduplicate_byte_spans
from tests.compare import to_sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    read_rows,
    split_words,
)

STRINGS = st.lists(st.text("ab", max_size=25).map(str.encode), min_size=1, max_size=6)
SMALL_SHARD_OPTIONS = {"block_bytes": 40_000, "shard_bytes": 20_000}


def windows(symbols, length: int) -> list:
    return [
        symbols[start : start + length] for start in range(len(symbols) - length + 1)
    ]


def covered(size: int, length: int, is_duplicate: list[bool]) -> np.ndarray:
    mask = np.zeros(size, bool)
    for start in np.flatnonzero(is_duplicate):
        mask[start : start + length] = True
    return mask


def find_marked_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def expected_word_repeats(rows, length: int) -> list[tuple]:
    texts = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    first_seen, results = {}, []
    for doc_id, words in sort_rows(texts):
        sort_key = math.inf if doc_id is None else doc_id
        is_duplicate = [
            first_seen.setdefault(window, sort_key) < sort_key
            for window in windows(words, length)
        ]
        mask = covered(len(words), length, is_duplicate)
        deduped_text = b" ".join(
            word for word, is_removed in zip(words, mask) if not is_removed
        ).decode()
        results.append(
            (doc_id, len(words), mask.sum(), find_marked_spans(mask), deduped_text)
        )
    return sort_rows(results)


def expected_byte_repeats(rows, length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    results = []
    counts = Counter(window for _, data in texts for window in windows(data, length))
    for doc_id, data in texts:
        mask = covered(
            len(data), length, [counts[w] > 1 for w in windows(data, length)]
        )
        deduped_bytes = np.frombuffer(data, np.uint8)[~mask].tobytes()
        results.append(
            (doc_id, len(data), mask.sum(), find_marked_spans(mask), deduped_bytes)
        )
    return sort_rows(results)


def collect_sorted(df) -> list[tuple]:
    return sort_rows(
        (*row[:3], list(map(tuple, row[3])), row[4]) for row in df.collect()
    )


@given(STRINGS, st.text("abc", max_size=25).map(str.encode), st.integers(0, 6))
def test_suffix_automaton_finds_maximal_matches_in_earlier_documents(
    references, text, cutoff_id
):
    automaton = SuffixAutomaton()
    for doc_id, reference in enumerate(references):
        automaton.add(reference, doc_id)

    def find_doc_ids(start: int, end: int) -> list[int]:
        earlier_docs = references[:cutoff_id] if start >= 0 and end <= len(text) else []
        return [
            doc_id for doc_id, doc in enumerate(earlier_docs) if text[start:end] in doc
        ]

    assert list(automaton.maximal_matches(text, cutoff_id, 2)) == [
        (start, end, find_doc_ids(start, end)[0])
        for start in range(len(text))
        for end in range(start + 2, len(text) + 1)
        if find_doc_ids(start, end)
        and not find_doc_ids(start - 1, end)
        and not find_doc_ids(start, end + 1)
    ]


@given(st.lists(st.integers(1, 3), max_size=200))
def test_suffix_array_is_lexicographically_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(STRINGS)
def test_matching_statistics_return_longest_repeat_length_per_position(strings):
    counts = Counter(
        w for data in strings for n in range(1, 26) for w in windows(data, n)
    )
    expected = [
        sum(counts[data[start:end]] > 1 for end in range(start + 1, len(data) + 1))
        for data in strings
        for start in range(len(data))
    ]
    index = RunLengthIndex(*arrays.to_byte_buffer(pa.array(strings)))
    assert index.matching_statistics().tolist() == expected


def test_run_length_index_stays_compact_with_duplicate_documents():
    text = np.random.default_rng(1).bytes(2000)
    single_index, repeated_index = (
        RunLengthIndex(*arrays.to_byte_buffer(pa.array([text] * n))) for n in (1, 50)
    )
    assert len(repeated_index.symbols) <= len(single_index.symbols) + 50


@given(STRINGS, st.integers(2, 9), st.integers(1, 20))
def test_duplicate_windows_have_same_anchor_key_and_distinct_runs(
    strings, window, chunk_size
):
    data, offsets = arrays.to_byte_buffer(pa.array(strings))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "STRETCH", chunk_size)
        starts, counts, keys = anchors.find_anchor_runs(
            data, offsets, window, window // 2
        )
        hashes = anchors.hash_windows(data, starts, counts, window)
    actual = [
        data[pos : pos + window].tobytes()
        for pos in arrays.concat_ranges(starts, counts)
    ]
    assert actual == [w for string in strings for w in windows(string, window)]
    assert len(set(zip(actual, np.repeat(keys, counts), hashes))) == len(set(actual))
    assert len(set(zip(actual, np.repeat(starts, counts)))) == len(actual)
    assert len(set(hashes)) == len(set(actual))


@pytest.mark.parametrize("length, broadcast_bytes", [(13, 0), (13, 1 << 30), (3, 0)])
def test_deduplicates_word_spans_in_edge_case_documents(
    awkward_spark, length, broadcast_bytes
):
    docs_df = corpora.with_conflicting_columns(
        documents(awkward_spark, make_edge_case_documents()), "spans"
    )
    result_df = deduplicate_word_spans(
        docs_df, length, broadcast_bytes=broadcast_bytes, **SMALL_SHARD_OPTIONS
    )
    assert collect_sorted(result_df) == expected_word_repeats(
        make_edge_case_documents(), length
    )


@pytest.mark.parametrize("length", [200, 17])
def test_deduplicates_byte_spans_in_edge_case_documents(awkward_spark, length):
    docs_df = corpora.with_conflicting_columns(
        documents(awkward_spark, make_edge_case_documents()), "kept"
    )
    result_df = deduplicate_byte_spans(docs_df, length, **SMALL_SHARD_OPTIONS)
    assert collect_sorted(result_df) == expected_byte_repeats(
        make_edge_case_documents(), length
    )


def test_matches_only_full_windows_within_document_boundaries(spark):
    rows = [
        (1, "a b c"),
        (2, "d e"),
        (3, "x b c d e"),
        (4, "y a b\nc z"),
        (5, "p q r p q r"),
    ]
    actual = to_sorted_tuples(
        deduplicate_word_spans(documents(spark, rows), 3), "doc_id", "text"
    )
    assert actual == [*rows[:3], (4, "y z"), rows[4]]
    rows = [(1, "abc"), (2, "de"), (3, "-bcde"), (4, "+abc+"), (5, "ssss"), (6, "ttt")]
    actual = to_sorted_tuples(
        deduplicate_byte_spans(documents(spark, rows), 3), "doc_id", "kept"
    )
    assert [data for _, data in actual] == [b"", b"de", b"-bcde", b"++", b"", b"ttt"]


def test_shared_boilerplate_does_not_skew_shards(spark, monkeypatch):
    def spy_into_shards(occurrences, shard_bytes: int) -> passages.PassageShards:
        shards = original_into_shards(occurrences, shard_bytes)
        sizes.extend(
            to_sorted_tuples(shards.passages.select("shard", F.octet_length("content")))
        )
        return shards

    sizes = []
    original_into_shards = passages._into_shards
    monkeypatch.setattr(passages, "_into_shards", spy_into_shards)
    footer = " ".join(f"footer{n}" for n in range(11))
    texts = [
        " ".join([*(f"w{n}-{k}" for k in range(20)), footer, str(n)])
        for n in range(1500)
    ] * 2
    result_df = deduplicate_word_spans(
        documents(spark, enumerate(texts)), **SMALL_SHARD_OPTIONS
    )
    assert to_sorted_tuples(result_df.groupBy("n_removed").count()) == [
        (0, 1500),
        (32, 1500),
    ]
    max_shard_bytes = max(
        sum(size for _, size in group)
        for _, group in groupby(sizes, lambda row: row[0])
    )
    assert (
        max_shard_bytes
        < 2 * SMALL_SHARD_OPTIONS["shard_bytes"]
        < substring_dedup.SHARD_BYTES
    )


def test_queries_return_digests_of_deduplicated_content(spark, small_tables):
    rows = read_rows(small_tables, "documents", "doc_id", "text")
    assert to_sorted_tuples(queries.substring_dedup(spark, small_tables)) == [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, _, deduped_text in expected_word_repeats(rows, 13)
    ]
    assert to_sorted_tuples(queries.suffix_array_dedup(spark, small_tables)) == [
        (*counts, len(spans), hashlib.sha256(deduped_bytes).hexdigest())
        for *counts, spans, deduped_bytes in expected_byte_repeats(rows, 200)
    ]
