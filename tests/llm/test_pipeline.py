"""Tests for the corpus pipeline and behaviour common to all corpus queries."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from playtally.catalog import find_queries
from playtally.definitions import load_sql_definition, has_sql_definition
from playtally.llm.__main__ import main
from playtally.llm.steps import store
from playtally.llm.tables import read_corpus_table
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import read_rows

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")
QUERIES = find_queries("llm")


@pytest.fixture(scope="module")
def stage_results(spark, medium_tables) -> list:
    results = [
        corpora.with_conflicting_columns(
            read_corpus_table(spark, medium_tables, "documents")
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], medium_tables)))
    return [result.toArrow() for result in results]


def test_filter_stages_drop_documents_and_preserve_columns(stage_results):
    for before, after in zip(stage_results, stage_results[1:-1]):
        assert after.schema.names == before.schema.names
        assert corpora.conflicting_columns_preserved(after)
        assert set(to_sorted_tuples(after, "doc_id", "source")) < set(
            to_sorted_tuples(before, "doc_id", "source")
        )
        assert all(
            len(text) == size
            for text, size in to_sorted_tuples(after, "text", "n_chars")
        )


def test_pipeline_filters_deduplicates_and_decontaminates_documents(
    stage_results, medium_tables
):
    labels = read_rows(medium_tables, "labels", "doc_id", "quality", "toxic")
    clean_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    assert (
        len(clean_ids - set(stage_results[1]["doc_id"].to_pylist()))
        <= len(clean_ids) // 50
    )
    final_texts = dict(to_sorted_tuples(stage_results[-2], "doc_id", "text"))
    assert not [
        doc_id for doc_id, quality, _ in labels if not quality and doc_id in final_texts
    ]
    assert len(set(final_texts.values())) == len(final_texts)
    corpus = "\0".join(final_texts.values())
    benchmark_rows = read_rows(medium_tables, "benchmark", "text")
    assert not [text for (text,) in benchmark_rows if text in corpus]
    assert to_sorted_tuples(stage_results[-1], "doc_id", "lossless") == [
        (doc_id, True) for doc_id in final_texts
    ]


def test_empty_tables_produce_empty_results(spark, small_tables, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{small_tables}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    jobs = [corpus_pipeline.run, *QUERIES.values()]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if has_sql_definition(QUERIES[name])]
)
def test_query_matches_sql_definition(spark, medium_tables, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{medium_tables}/{table}.parquet").create_view(table)
        expected = conn.sql(load_sql_definition(QUERIES[name])).to_arrow_table()
    assert_same_rows(QUERIES[name](spark, medium_tables), expected)


def test_query_runs_from_cli(spark, small_tables, tmp_path):
    main(
        ["line_dedup", small_tables, f"{tmp_path}/result", "--set", "window=1000"],
        spark,
    )
    assert set(pq.read_table(tmp_path / "result")["n_removed_lines"].to_pylist()) == {0}
