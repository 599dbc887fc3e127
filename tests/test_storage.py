"""Test Parquet tables, keyed tables, scratch storage and archiving."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playtally.errors import LoadError
from playtally.storage import parquet, paths, scratch
from playtally.storage.keyed_table import KeyedTable
from tests.compare import to_sorted_tuples
from tests.samples import (
    read_file_tree,
    create_dataframe,
    july_date,
    june_date,
    write_files,
)


@pytest.fixture
def items(spark):
    return lambda *rows: create_dataframe(
        spark, rows, key="string", date="date", value="int"
    )


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path), "key")


def test_upsert_replaces_matching_rows_and_preserves_others(table, items):
    table.upsert(
        items(("a", june_date(1), 1), ("b", june_date(2), 2), ("c", july_date(1), 3))
    )
    july_files = [file for file in table.read().inputFiles() if "2024-07" in file]
    counts = table.upsert(
        items(
            ("a", june_date(1), None), ("d", june_date(3), 4), (None, june_date(3), 5)
        )
    )
    assert counts == (2, 1)
    assert to_sorted_tuples(table.read(), "key", "value") == [
        ("a", None),
        ("b", 2),
        ("c", 3),
        ("d", 4),
    ]
    assert july_files and set(july_files) <= set(table.read().inputFiles())


def test_upsert_deduplicates_keys_by_sort_order(table, items):
    table.upsert(
        items(("a", june_date(1), 1), ("a", june_date(1), 9), ("a", june_date(1), 5)),
        [F.desc("value")],
    )
    assert to_sorted_tuples(table.read(), "value") == [(9,)]


def test_interrupted_upsert_leaves_table_readable_and_can_be_retried(
    table, items, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table.upsert(items(("a", june_date(1), 1)))
    snapshot = table.read()
    update = items(("a", june_date(1), 2))
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(paths, "publish_text", raise_interrupt)
        table.upsert(update)
    assert to_sorted_tuples(table.read(), "value") == [(1,)]
    table.upsert(update)
    assert to_sorted_tuples(table.read(), "value") == [(2,)]
    assert to_sorted_tuples(snapshot, "value") == [(1,)]
    assert len(table.superseded_folders()) == 2


def test_replace_days_overwrites_only_specified_dates(table, items):
    table.upsert(
        items(
            ("a", june_date(1), 1),
            ("b", june_date(1), 2),
            ("c", june_date(2), 3),
            ("d", july_date(1), 4),
        )
    )
    source_df = items(
        ("a", june_date(1), None),
        ("e", june_date(1), 5),
        (None, june_date(1), 6),
        ("c", june_date(2), 7),
    )
    table.replace_days(source_df, [june_date(1), july_date(1)])
    assert to_sorted_tuples(table.read(), "key", "value") == [
        ("a", None),
        ("c", 3),
        ("e", 5),
    ]


def test_sync_returns_changes_and_is_idempotent(table, items, tmp_path):
    table.sync(
        items(
            ("a", june_date(1), 1),
            ("b", june_date(1), 2),
            ("c", june_date(2), 3),
            ("d", july_date(1), 4),
        )
    )
    source_df = items(
        ("a", june_date(1), None), ("c", june_date(2), 3), ("e", june_date(1), 5)
    )
    changes = to_sorted_tuples(table.sync(source_df), "key", "action")
    assert changes == [
        ("a", "update"),
        ("b", "delete"),
        ("d", "delete"),
        ("e", "insert"),
    ]
    assert to_sorted_tuples(table.read(), "key", "value") == [
        ("a", None),
        ("c", 3),
        ("e", 5),
    ]
    files_before = read_file_tree(tmp_path)
    assert table.sync(source_df).isEmpty()
    assert read_file_tree(tmp_path) == files_before


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    paths.publish_text(spark, f"{tmp_path}/pointer", "first")
    with pytest.raises(FileExistsError):
        paths.publish_text(spark, f"{tmp_path}/pointer", "second")
    assert paths.read_text(spark, f"{tmp_path}/pointer") == "first"


def test_rebuild_clears_partitions_without_replacement_rows(spark, items, tmp_path):
    df = items(("a", june_date(1), 1), ("b", june_date(2), 2), ("c", june_date(3), 3))
    path = str(tmp_path)
    parquet.write_table(df, path, ["date"])
    parquet.rebuild_partitions(
        items(("d", june_date(1), 4)), path, "date", [june_date(1), june_date(2)]
    )
    assert to_sorted_tuples(
        parquet.read_with_schema(spark, path, df.schema), "key"
    ) == [("c",), ("d",)]


def test_write_table_does_not_overwrite_non_table_directory(items, tmp_path):
    write_files(tmp_path, {"thesis.txt": ["irreplaceable"]})
    with pytest.raises(FileExistsError, match="thesis.txt"):
        parquet.write_table(items(), str(tmp_path))
    assert list(read_file_tree(tmp_path)) == ["thesis.txt"]


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    materialized = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_upsert_merges_schemas_and_rejects_type_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key")
    fields = {"key": "string", "date": "date"}
    table.upsert(
        create_dataframe(
            spark,
            [("a", june_date(1), 7), ("b", june_date(1), 7)],
            **fields,
            source_no="int",
        )
    )
    table.upsert(
        create_dataframe(spark, [("b", june_date(1), "new")], **fields, note="string")
    )
    assert to_sorted_tuples(table.read()) == [
        ("a", june_date(1), 7, None),
        ("b", june_date(1), None, "new"),
    ]
    with pytest.raises(LoadError, match="source_no:int, not string"):
        table.upsert(
            create_dataframe(
                spark, [("c", june_date(1), "7")], **fields, source_no="string"
            )
        )
