"""Sorting, shuffling, writes and task sizing for jobs that process large exports."""

import json
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.catalog import find_queries
from playtally.operators import graphs, joins, sizing, tallies
from playtally.plans import erasure, store_merges
from playtally.sources.tables import read_inputs
from playtally.storage import parquet, paths
from playtally.storage.keyed_table import KeyedTable
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.samples import create_dataframe

QUERIES = find_queries()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small_tasks(spark):
    """Return a session with auto-broadcast disabled and a 1 KB advisory partition size."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


@pytest.mark.parametrize(
    "listings, join", [(2, "ShuffledHashJoin"), (200, "SortMergeJoin")]
)
def test_ordered_join_matches_plain_join_and_sorts_within_partitions(
    small_tasks, listings, join
):
    fact_df = small_tasks.range(300).selectExpr(
        "nullif(id % 7, 3) AS key", "id % 5 AS day"
    )
    labels = [*[(0, "hit")] * listings, (2, "two"), (None, "no key")]
    dimension_df = create_dataframe(small_tasks, labels, key="bigint", label="string")
    joined_df = joins.ordered_join(
        fact_df, dimension_df, "key", "left", {0: 4, None: 2}, ["day"], 300
    )
    assert join in get_executed_plan(joined_df)
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", "left"))
    sort_keys = joined_df.select(
        F.spark_partition_id(), "day", F.nvl("key", F.lit(-1))
    ).collect()
    assert sort_keys == sorted(sort_keys)


@pytest.fixture
def dated_table(spark, tmp_path) -> erasure.DatedTable:
    df = spark.range(30).selectExpr(
        "id % 5 AS user_id", "date_from_unix_date(id % 3) AS day"
    )
    stored_df = parquet.overwrite(df, str(tmp_path), ["day"])
    return erasure.DatedTable(spark, str(tmp_path), "day", stored_df.schema)


def count_rows_per_user(table: erasure.DatedTable) -> Counter:
    return Counter(
        user_id
        for (user_id,) in to_sorted_tuples(
            table.spark.read.parquet(table.path), "user_id"
        )
    )


def test_erasure_resumes_after_partial_move_without_rewriting_retained_rows(
    spark, dated_table, tmp_path, monkeypatch
):
    def move_one_file_then_fail(session, source: str, target: str) -> None:
        original_move(session, source, target)
        if source.endswith(".parquet"):
            raise OSError("made-up power cut")

    original_move = paths.move
    closed_accounts_df = spark.range(1).toDF("user_id")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(paths, "move", move_one_file_then_fail)
        dated_table.erase(closed_accounts_df)
    staged_files = [
        file.parts[-2:] for file in tmp_path.glob("_erasure/rows/*/*.parquet")
    ]
    dated_table.erase(closed_accounts_df)
    assert staged_files and all(
        tmp_path.joinpath(*file).exists() for file in staged_files
    )
    assert count_rows_per_user(dated_table) == dict.fromkeys(range(1, 5), 6)
    column_metadata = (
        pq.read_metadata(tmp_path.joinpath(*staged_files[0])).row_group(0).column(0)
    )
    assert column_metadata.compression == "ZSTD"


def test_erasure_replays_unpartitioned_journal(spark, dated_table):
    journal_path = f"{dated_table.path}/_erasure/rows"
    df = spark.read.parquet(dated_table.path)
    df.where("user_id != 0 AND day = '1970-01-01'").write.parquet(journal_path)
    paths.publish_text(spark, f"{journal_path}/_DAYS", json.dumps(["1970-01-01"]))
    dated_table.erase(spark.range(0).toDF("user_id"))
    assert count_rows_per_user(dated_table) == {0: 4} | dict.fromkeys(range(1, 5), 6)


def test_page_rank_uses_hashed_join_keys_unless_hashes_collide(
    awkward_spark, monkeypatch
):
    def spy_join_dimensions(df, *args):
        key_types.append(dict(df.dtypes)["source"])
        return joins.join_dimensions(df, *args)

    key_types = []
    rows = [("a", "b", 1), ("b", "c", 2), ("b", "a", 1), ("c", "d", 5)]
    edges_df = create_dataframe(
        awkward_spark, rows, source="string", target="string", weight="bigint"
    )
    monkeypatch.setattr(graphs, "join_dimensions", spy_join_dimensions)
    hashed_result_df = graphs.page_rank(edges_df, 2, 0.85)
    monkeypatch.setattr(F, "xxhash64", F.length)
    assert_same_rows(graphs.page_rank(edges_df, 2, 0.85), hashed_result_df)
    assert key_types == ["bigint", "string"]


def test_large_aggregate_is_sized_without_coalescing(spark, monkeypatch):
    aggregated_df = spark.range(500_000).groupBy("id").count()
    monkeypatch.setattr(
        type(aggregated_df), "coalesce", lambda *_: pytest.fail("one task has it all")
    )
    assert sizing.measure_join_sides([aggregated_df])[0].fits


def test_song_totals_partition_count_scales_with_play_volume(
    spark, small_tasks, odd_tables
):
    baseline_df, scaled_df = (
        tallies.song_totals(read_inputs(s, odd_tables)) for s in (spark, small_tasks)
    )
    (num_partitions,) = re.findall(
        r"\(track_id#\d+, (\d+)\), REPARTITION_BY_NUM", get_executed_plan(scaled_df)
    )
    assert int(num_partitions) > spark.sparkContext.defaultParallelism
    assert_same_rows(scaled_df, baseline_df)


def test_song_chart_sync_returns_same_rows_at_higher_parallelism(
    spark, small_tasks, odd_tables, monkeypatch
):
    def spy_tasks_for(*args) -> int:
        task_counts.append(sizing.tasks_for(*args))
        return task_counts[-1]

    task_counts = []
    sync = QUERIES["top_songs_store_sync"]
    monkeypatch.setattr(tallies, "tasks_for", spy_tasks_for)
    assert_same_rows(sync(small_tasks, odd_tables), sync(spark, odd_tables))
    assert min(task_counts[:2]) > max(task_counts[2:])


def test_song_chart_sync_temporarily_reduces_input_split_size(
    spark, odd_tables, tmp_path, monkeypatch
):
    def spy_sync(*args) -> DataFrame:
        split_sizes.append(spark.conf.get(config_key))
        return original_sync(*args)

    split_sizes = []
    config_key = "spark.sql.files.maxPartitionBytes"
    original_sync = KeyedTable.sync
    monkeypatch.setattr(KeyedTable, "sync", spy_sync)
    table = KeyedTable(spark, str(tmp_path), "genre_date_song_key")
    store_merges.sync_song_chart(read_inputs(spark, odd_tables), table)
    assert split_sizes == ["32m"]
    assert spark.conf.get(config_key, None) is None
