"""Check that writes neither lose nor duplicate rows when tasks fail midway and are retried.

The tests inject the task failures.
"""

from collections.abc import Collection, Iterator, Mapping
from functools import partial

import pyarrow as pa
import pytest
from pyspark import TaskContext

from playtally.storage import parquet, remote
from playtally.storage.clients import ObjectStoreClient
from playtally.storage.keyed_table import KeyedTable
from tests.compare import assert_same_rows
from tests.samples import create_dataframe, july_date, june_date


@pytest.fixture
def die_once(tmp_path_factory):
    """Yield a function that fails a task's first attempt. Teardown asserts that a failure occurred."""
    failure_marker = tmp_path_factory.mktemp("lost") / "task"

    def fail_first_attempt() -> None:
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("the executor is gone")

    yield fail_first_attempt
    assert failure_marker.exists()


@pytest.fixture
def items(spark):
    rows = [(f"k{n}", june_date(25) if n % 2 else july_date(1), n) for n in range(200)]
    return create_dataframe(spark, rows, key="string", date="date", value="int")


@pytest.fixture
def shaky_items(items, die_once):
    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        die_once()

    return items.mapInArrow(yield_then_fail, items.schema)


def test_put_items_writes_all_items_after_task_retry(items, tmp_path, die_once):
    class FlakyClient(ObjectStoreClient):
        def put(self, table: str, items: Mapping[str, str]) -> Collection[str]:
            rejected_keys = super().put(table, items)
            die_once()
            return rejected_keys

    client_factory = partial(FlakyClient, tmp_path.as_uri())
    assert remote.put_items(items, "charts", "key", client_factory) == 200
    assert_same_rows(
        remote.get_items(items.select("key"), "charts", client_factory, items.schema),
        items,
    )


def test_upsert_stores_each_item_once_after_task_retry(
    spark, items, shaky_items, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "key")
    assert table.upsert(shaky_items) == (200, 0)
    assert_same_rows(table.read(), items)


def test_partition_overwrite_stores_each_row_once_after_task_retry(
    spark, items, shaky_items, tmp_path
):
    assert parquet.replace_and_list_partitions(
        shaky_items, str(tmp_path), ["date"]
    ) == [june_date(25), july_date(1)]
    assert_same_rows(
        parquet.read_with_schema(spark, str(tmp_path), items.schema), items
    )
