"""Check that every query with a SQL definition returns the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from playtally.catalog import find_queries
from playtally.definitions import load_sql_definition, has_sql_definition
from tests.compare import assert_same_rows, run_sql

QUERIES = {
    name: query for name, query in find_queries().items() if has_sql_definition(query)
}
# Maps each dataset fixture to the Spark session fixture used to read it.
SPARK_FIXTURE_BY_DATASET = {
    "small_tables": "spark",
    "odd_tables": "awkward_spark",
    "empty_tables": "spark",
}
MAX_CONCURRENT_QUERIES = 6


def _run_query(name: str, spark: SparkSession, data_dir: str) -> pa.Table:
    return QUERIES[name](spark, data_dir).toArrow()


@pytest.fixture(scope="module")
def results(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case. Queries run concurrently, as one alone leaves cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    futures = {}
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    for case in cases:
        name, dataset = case["name"], case["tables"]
        spark, data_dir = map(
            request.getfixturevalue, (SPARK_FIXTURE_BY_DATASET[dataset], dataset)
        )
        futures[name, dataset] = pool.submit(_run_query, name, spark, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SPARK_FIXTURE_BY_DATASET)
def test_query_matches_sql_definition(request, results, name, tables):
    expected = run_sql(
        load_sql_definition(QUERIES[name]), request.getfixturevalue(tables)
    )
    assert expected.num_rows or tables == "empty_tables"
    assert_same_rows(results[name, tables].result(), expected)
