"""Tests for detecting benchmark contamination in documents. All questions are synthetic."""

import random

import pytest

from playtally.llm import queries
from playtally.llm.decontamination import flag_contaminated_documents
from tests.compare import to_sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import documents, sort_rows, generate_text, read_rows

TEMPLATE = (
    "{0} walks {2} {4} to the old mill every morning, and {1} walks {3} {4} to the harbour. "
    "After the first {2} {4} they both stop for a rest. How much farther does {1} walk than {0}?"
)
QUESTION = TEMPLATE.format("Mara", "Otto", 3, 7, "miles")
SHORT_QUESTION = "Which river flows through the town of Velmar?"
NUMERIC_QUESTION = "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14"
BENCHMARK = [
    (1, QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_QUESTION),
    (4, "Yes or no?"),
    (5, None),
    (6, QUESTION),
]
LONG_TEXT = generate_text(random.Random(1), 60_000)
VERBATIM, CHANGED = "verbatim", "reparameterised"
CASES = {
    "a copy": (f"Homework. {QUESTION} Good luck", VERBATIM, [1]),
    "a copy at the end of a long text": (f"{LONG_TEXT} {QUESTION}", VERBATIM, [1]),
    "lower case": (QUESTION.lower(), VERBATIM, [1]),
    "upper case": (QUESTION.upper(), VERBATIM, [1]),
    "title case": (QUESTION.title(), VERBATIM, [1]),
    "other punctuation": (QUESTION.replace(" ", " |\n"), VERBATIM, [1]),
    "thirteen words": (" ".join(QUESTION.split()[5:18]), VERBATIM, [1]),
    "twelve words": (" ".join(QUESTION.split()[5:17]), None, []),
    "new values": (
        TEMPLATE.format("Ödön", "Li", "1,200.5", "nine", "km"),
        CHANGED,
        [1],
    ),
    "swapped names": (TEMPLATE.format("Otto", "Mara", 4, 4, "yards"), CHANGED, [1]),
    "two people become one": (TEMPLATE.format("Li", "Li", 4, 5, "km"), None, []),
    "one number becomes two": (
        TEMPLATE.format("Ann", "Li", 4, 5, "km").replace("first 4", "first 2"),
        None,
        [],
    ),
    "a name in place of a number": (
        TEMPLATE.format("Ann", "Li", "Bo", "Cy", "km")[:120],
        None,
        [],
    ),
    "two variants": (
        " ".join(
            TEMPLATE.format(*names, 8, 9, "km")
            for names in (("Al", "Bo"), ("Cy", "Di"))
        ),
        CHANGED,
        [1],
    ),
    "a short item": (
        f"Quiz: {SHORT_QUESTION.replace('Velmar', 'Ostin')}",
        CHANGED,
        [2],
    ),
    "two items": (f"{SHORT_QUESTION} {QUESTION}", VERBATIM, [1, 2]),
    "the same figures": (NUMERIC_QUESTION, VERBATIM, [3]),
    "other figures": (" ".join(map(str, range(100, 140))), None, []),
    "nothing but names": ("Mara Otto " * 50, None, []),
    "an item that is too short to tell": ("Yes or no?", None, []),
    "a long clean text": (LONG_TEXT, None, []),
    "an empty text": ("", None, []),
    "no text": (None, None, []),
}


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module", params=["spark", "awkward_spark"])
def verdicts(request) -> dict[str, dict]:
    spark = request.getfixturevalue(request.param)
    docs_df = documents(spark, enumerate(text for text, _, _ in CASES.values()))
    result = (
        flag_contaminated_documents(docs_df, items(spark, BENCHMARK))
        .toArrow()
        .sort_by("doc_id")
    )
    return dict(zip(CASES, result.to_pylist(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_detects_leaks_without_false_positives(verdicts, case):
    (_, leak_kind, item_ids), row = CASES[case], verdicts[case]
    assert (row["leak_kind"], row["item_ids"]) == (leak_kind, item_ids)
    assert row["contaminated"] == bool(leak_kind) == bool(row["leaked_windows"])


def test_flags_rows_with_duplicate_or_null_ids_independently(spark):
    rows = [
        (1, SHORT_QUESTION),
        (1, SHORT_QUESTION),
        (1, "clean"),
        (None, SHORT_QUESTION),
        (None, "clean"),
    ]
    docs_df = corpora.with_conflicting_columns(
        documents(spark, rows), "contaminated", "item_id"
    )
    benchmark_df = corpora.with_conflicting_columns(
        items(spark, [(None, SHORT_QUESTION)])
    )
    result = flag_contaminated_documents(docs_df, benchmark_df).toArrow()
    expected = sort_rows(
        (doc_id, text == SHORT_QUESTION, int(text == SHORT_QUESTION))
        for doc_id, text in rows
    )
    assert (
        to_sorted_tuples(result, "doc_id", "contaminated", "leaked_windows") == expected
    )
    assert corpora.conflicting_columns_preserved(result)


def test_detects_single_window_at_every_offset(spark):
    window = " ".join(QUESTION.split()[5:18])
    docs_df = documents(
        spark, [(offset, "la " * offset + window) for offset in range(16)]
    )
    result = flag_contaminated_documents(docs_df, items(spark, [(1, QUESTION)]))
    assert to_sorted_tuples(result, "leaked_windows") == [(1,)] * 16


def test_empty_benchmark_flags_no_documents(spark):
    result = flag_contaminated_documents(
        documents(spark, [(1, QUESTION)]), items(spark, [])
    )
    assert to_sorted_tuples(result, "contaminated") == [(False,)]


def test_query_flags_only_documents_containing_benchmark_items(spark, medium_tables):
    questions = [text for (text,) in read_rows(medium_tables, "benchmark", "text")]
    rows = read_rows(medium_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(question in text for question in questions))
        for doc_id, text in rows
    ]
    result = queries.benchmark_decontamination(spark, medium_tables)
    assert to_sorted_tuples(result, "doc_id", "contaminated") == sort_rows(expected)
    assert any(is_contaminated for _, is_contaminated in expected)
