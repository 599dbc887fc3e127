"""Tests for line deduplication against a sequential reference implementation."""

import random

import pytest

from playtally.llm import queries
from playtally.llm.line_dedup import deduplicate_lines
from tests.compare import to_sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import documents, sort_rows, read_rows

COLUMNS = ("doc_id", "n_lines", "n_removed_lines", "text")


def expected_rows(rows, window_size: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sort_rows(set(rows)):
        lines, removed = [] if text is None else text.split("\n"), set()
        non_blank = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.encode().strip())
        ]
        for window_lines in zip(*(non_blank[n:] for n in range(window_size))):
            line_numbers, content = zip(*window_lines)
            if content in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(content)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(lines),
            len(removed),
            text and deduped_text,
        )
    return sort_rows(results[row] for row in rows)


def test_removes_duplicate_windows_and_merges_overlaps(spark):
    rows = [
        (2, "x\na\n\n b\r\nc\nd\ny\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb"),
        (4, "\n\n\n\n"),
    ]
    result = deduplicate_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in result] == ["a\nb\nc\nd", "x\ny", "a\nb", "\n\n\n\n"]
    assert [row.removed_lines for row in result] == [[], [(1, 6), (7, 10)], [], []]


@pytest.mark.parametrize("window", [1, 3])
def test_matches_reference_on_edge_cases(awkward_spark, window):
    rng = random.Random(1)
    lines = [*"abcdefghijklmnop", "", " ", " a", "é\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(15))) for _ in range(400)]
    texts += ["\n".join(rng.choices(lines, k=50_000)), "x" * 300_000, None, ""]
    footers = [(n, f"{n}\nall\nrights\nreserved") for n in range(1000, 1300)]
    rows = [
        *enumerate(texts),
        *footers,
        *[(-1, "r\ns\nt\nr\ns\nt")] * 2,
        (None, texts[7]),
    ]
    docs_df = corpora.with_conflicting_columns(
        documents(awkward_spark, rows[::-1]), "n_lines"
    )
    result = deduplicate_lines(docs_df, window).toArrow()
    assert to_sorted_tuples(result, *COLUMNS) == expected_rows(rows, window)
    assert corpora.conflicting_columns_preserved(result)


def test_keeps_shared_lines_once_across_documents_with_same_id(spark):
    result = deduplicate_lines(documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")]))
    assert to_sorted_tuples(result, "n_removed_lines") == [(0,), (3,)]


def test_query_matches_reference_on_full_table(spark, medium_tables):
    rows = read_rows(medium_tables, "documents", "doc_id", "text")
    assert to_sorted_tuples(
        queries.line_dedup(spark, medium_tables), *COLUMNS
    ) == expected_rows(rows, 3)
