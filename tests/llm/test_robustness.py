"""Tests for the operators under key skew and simulated task failures."""

import pytest
from pyspark import TaskContext

from playtally.llm import packets, queries
from playtally.llm.embedding_dedup import find_near_duplicate_vectors
from playtally.llm.line_dedup import deduplicate_lines
from playtally.llm.simhash import find_near_duplicate_groups
from playtally.llm.url_filter import apply_url_rules
from playtally.operators import joins
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.samples import create_dataframe

ROWS, HOT_ROWS = 75_000, 25_000


@pytest.fixture
def salts_a_key(monkeypatch):
    def spy_salted_join(fact_df, dimension_df, key, how, hot_keys):
        salted_keys.extend(hot_keys)
        return original_salted_join(fact_df, dimension_df, key, how, hot_keys)

    salted_keys = []
    original_salted_join = joins.salted_join
    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    yield
    assert salted_keys


def make_skewed_df(spark, hot_expr: str, default_expr: str, *columns: str):
    return (
        spark.range(ROWS)
        .selectExpr("id", f"if(id % 3 = 0, {hot_expr}, {default_expr})")
        .toDF(*columns)
    )


def test_line_dedup_handles_skew_from_shared_footer(awkward_spark, salts_a_key):
    docs_df = make_skewed_df(
        awkward_spark, r"id || '\na\nb\nc'", "string(id)", "doc_id", "text"
    )
    counts_df = deduplicate_lines(docs_df).groupBy("n_removed_lines").count()
    assert to_sorted_tuples(counts_df) == [(0, ROWS - HOT_ROWS + 1), (3, HOT_ROWS - 1)]


def test_simhash_handles_skew_from_duplicate_documents(awkward_spark, salts_a_key):
    docs_df = make_skewed_df(
        awkward_spark, "'the same'", "string(id)", "doc_id", "text"
    )
    sizes_df = find_near_duplicate_groups(docs_df).groupBy("component_id").count()
    assert to_sorted_tuples(sizes_df.where("count > 1")) == [(0, HOT_ROWS)]


def test_embedding_dedup_handles_skew_from_duplicate_and_null_vectors(
    awkward_spark, salts_a_key
):
    vectors_df = make_skewed_df(
        awkward_spark, "array(1F, 2F)", "NULL", "vec_id", "embedding"
    )
    counts_df = find_near_duplicate_vectors(vectors_df).groupBy("n_links").count()
    assert to_sorted_tuples(counts_df) == [
        (0, ROWS - HOT_ROWS),
        (HOT_ROWS - 1, HOT_ROWS),
    ]


def test_url_filter_handles_skew_from_shared_host(awkward_spark, salts_a_key):
    pages_df = make_skewed_df(
        awkward_spark, "'x://big.example/' || id", "'x://' || id", "page_id", "url"
    )
    fields = dict.fromkeys(("host", "path", "verdict"), "string")
    rules_df = create_dataframe(awkward_spark, [("example", "/", "block")], **fields)
    result_df = apply_url_rules(
        pages_df.selectExpr("*", "map(1, 2) AS headers"), rules_df
    )
    counts_df = result_df.groupBy("verdict").count()
    assert to_sorted_tuples(counts_df) == [
        ("allow", ROWS - HOT_ROWS),
        ("block", HOT_ROWS),
    ]


@pytest.mark.parametrize("query", [queries.suffix_array_dedup, queries.katz_scores])
def test_results_are_unchanged_after_task_retries(
    spark, small_tables, tmp_path, monkeypatch, query
):
    def fail_first_attempt(*args):
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("the executor is gone")
        return original_pack(*args)

    expected = query(spark, small_tables).toArrow()
    original_pack = packets._pack
    failure_marker = tmp_path / "x"
    monkeypatch.setattr(packets, "_pack", fail_first_attempt)
    assert_same_rows(query(spark, small_tables), expected)
    assert failure_marker.exists()
