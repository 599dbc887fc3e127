"""End-to-end tests of the daily ETL, load and publish jobs, from CSV files to stored tables."""

import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from playtally import layout
from playtally.cli import main
from playtally.errors import InputError, LoadError
from playtally.layout import OutputTables
from playtally.operators import joins
from playtally.operators.kpis import GENRE_LISTEN_COUNT
from playtally.plans import restart_drill
from playtally.plans.daily_etl import run_daily_etl
from playtally.plans.publish import publish_all_sources
from playtally.plans.restart_drill import audit_outputs
from playtally.plans.store_load import load_source, get_store_table
from playtally.storage import parquet
from playtally.storage.keyed_table import KeyedTable
from tests.compare import to_sorted_tuples
from tests.samples import (
    SAMPLE_DELIVERY,
    PLAY_HEADER,
    read_file_tree,
    june_date,
    write_files,
)

EXPECTED_AUDIT_ROWS = [
    (1, june_date(24), 1, 1, 1),
    (1, june_date(25), 4, 2, 4),
    (2, june_date(25), 1, 1, 1),
]


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory) -> str:
    root = write_files(tmp_path_factory.mktemp("delivery"), SAMPLE_DELIVERY)
    assert main(["etl", root, "--run-date", "2024-07-01"], spark) == 0
    return root


@pytest.fixture
def root(first_run, tmp_path) -> Path:
    """Return a copy of the data root after one daily ETL run."""
    return shutil.copytree(first_run, tmp_path / "root")


def read_listen_counts(spark, root: Path) -> list[tuple]:
    items_df = get_store_table(
        spark, OutputTables(str(root)), GENRE_LISTEN_COUNT
    ).read()
    return to_sorted_tuples(items_df, "genre_date_key", "listen_count")


def test_new_run_overwrites_valid_sources_and_skips_invalid_sources(
    spark, root, caplog
):
    caplog.set_level(logging.INFO, "playtally")
    valid_csv = [PLAY_HEADER, "1,b,2024-06-26", "1,b,soon"]
    invalid_csv = ["user_id,track_id", "1,a"]
    write_files(
        root,
        {
            layout.get_play_file_path(1): valid_csv,
            layout.get_play_file_path(2): invalid_csv,
        },
    )
    assert run_daily_etl(spark, str(root)) == [1, 3]
    assert to_sorted_tuples(audit_outputs(spark, OutputTables(str(root)))) == [
        (1, june_date(26), 1, 1, 1),
        EXPECTED_AUDIT_ROWS[2],
    ]
    assert {
        "skipping raw_data/streams2/streams2.csv: no listen_time",
        "users: 2 rows",
        "songs: 2 rows",
        "streams1: 2 rows",
        "streams1: 1 nulls in listen_time",
    } <= set(caplog.messages)


def test_restart_preserves_completed_tables_and_replaces_partial_writes(
    spark, tmp_path, caplog
):
    def fail_after_write(path: str) -> None:
        raise OSError(f"power cut after {path}")

    root = write_files(tmp_path, SAMPLE_DELIVERY)
    processed_dir = tmp_path / "processed_data"
    with pytest.raises(OSError):
        run_daily_etl(
            spark, root, run_id="2024-07-01T02:00/1", on_stored=fail_after_write
        )
    assert "failed: power cut" in caplog.text
    completed_files = read_file_tree(processed_dir / "source_no=1")
    # Simulate a crash partway through writing source 2.
    next((processed_dir / "source_no=2").glob("_PROCESSED*")).unlink()
    write_files(
        processed_dir, {"source_no=2/listen_date=2024-06-25/part-9.parquet": ["torn"]}
    )

    run_daily_etl(spark, root, run_id="2024-07-01T02:00/1")
    files_after = read_file_tree(processed_dir / "source_no=1")
    assert {
        path: files_after[path] for path in files_after if "_FINISHED" not in path
    } == completed_files
    assert (
        to_sorted_tuples(audit_outputs(spark, OutputTables(root)))
        == EXPECTED_AUDIT_ROWS
    )

    files_before_rerun = read_file_tree(tmp_path)
    run_daily_etl(spark, root, run_id="2024-07-01T02:00/1")
    assert read_file_tree(tmp_path) == files_before_rerun


def test_restart_drill_fails_if_restart_is_noop(spark, odd_tables, monkeypatch):
    def run_first_attempt_only(*args, **kwargs):
        if "on_stored" in kwargs:
            run_daily_etl(*args, **kwargs)

    monkeypatch.setattr(restart_drill, "run_daily_etl", run_first_attempt_only)
    with pytest.raises(AnalysisException, match="genre_listen_count"):
        restart_drill.etl_restart_after_stop(spark, odd_tables)


def test_plays_are_parsed_once_and_shuffled_twice_without_broadcast(
    awkward_spark, tmp_path, monkeypatch, capsys, caplog
):
    def wrap_with_explain(func):
        return lambda df, *args: (df.explain(), func(df, *args))[1]

    for module, name in (
        (joins, "materialize"),
        (joins, "hot_keys"),
        (parquet, "overwrite_each"),
    ):
        monkeypatch.setattr(module, name, wrap_with_explain(getattr(module, name)))
    caplog.set_level(logging.INFO, "playtally")
    run_daily_etl(awkward_spark, write_files(tmp_path, SAMPLE_DELIVERY))
    plans = capsys.readouterr().out
    assert plans.count("FileScan csv") == len(SAMPLE_DELIVERY)
    # Each of the two joins shuffles the plays and one dimension table.
    assert plans.count("Exchange hashpartitioning") == 4
    assert {"streams1: 7 rows", "streams1: 1 nulls in user_id"} <= set(caplog.messages)
    assert (
        to_sorted_tuples(audit_outputs(awkward_spark, OutputTables(str(tmp_path))))
        == EXPECTED_AUDIT_ROWS
    )


def test_dimension_tables_can_be_deduplicated_by_key(spark, tmp_path):
    files_with_duplicates = {
        p: SAMPLE_DELIVERY[p] + SAMPLE_DELIVERY[p][1:]
        for p in (layout.USERS_FILE, layout.SONGS_FILE)
    }
    root = write_files(tmp_path, SAMPLE_DELIVERY | files_with_duplicates)
    run_daily_etl(spark, root, one_row_per_key=True)
    assert (
        to_sorted_tuples(audit_outputs(spark, OutputTables(root)))
        == EXPECTED_AUDIT_ROWS
    )


def test_load_is_last_write_wins_and_idempotent(spark, root):
    assert load_source(spark, str(root), 1)["genre_listen_count"] == (2, 1)
    assert read_listen_counts(spark, root) == [
        ("jazz#2024-06-24", 1),
        ("rock#2024-06-25", 3),
    ]
    for source in ("2", "2", "3"):
        assert main(["load", str(root), source], spark) == 0
        assert read_listen_counts(spark, root) == [
            ("jazz#2024-06-24", 1),
            ("rock#2024-06-25", 1),
        ]


def test_stored_items_can_be_read_by_key(spark, root, capsys):
    lookup_command = ["items", str(root), "top_songs", "--key", "jazz#2024-06-24#b"]
    assert main(lookup_command, spark) == 1
    load_source(spark, str(root), 1)
    assert main(lookup_command, spark) == 0
    stdout = capsys.readouterr().out
    assert "Bee" in stdout and "rock" not in stdout


def test_load_fails_on_missing_or_corrupt_export(spark, root):
    assert main(["load", str(root), "4"], spark) == 1
    # Simulate corruption with a data file that is not valid Parquet.
    write_files(root, {"keyed_exports/top_songs/source_no=1/part-9.parquet": ["torn"]})
    with pytest.raises(LoadError, match="top_songs"):
        load_source(spark, str(root), 1)


def test_exports_can_be_loaded_into_object_store(spark, root):
    assert (
        main(["load", str(root), "1", "--object-store", f"{root}/bucket"], spark) == 0
    )
    assert len(read_file_tree(root / "bucket/genre_listen_count")) == 2
    assert len(read_file_tree(root / "bucket/top_genres")) == 3


def test_publish_aggregates_sources_and_archives_only_after_successful_load(
    spark, tmp_path, monkeypatch
):
    def fail_upsert(*_, **__):
        raise OSError("the store is down")

    root = write_files(tmp_path, SAMPLE_DELIVERY)
    raw_files = read_file_tree(tmp_path / "raw_data")
    with monkeypatch.context() as patch, pytest.raises(LoadError):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        publish_all_sources(spark, root)
    assert read_file_tree(tmp_path / "raw_data") == raw_files

    assert main(["publish", root], spark) == 0
    assert read_listen_counts(spark, tmp_path) == [
        ("jazz#2024-06-24", 1),
        ("rock#2024-06-25", 4),
    ]
    assert read_file_tree(tmp_path / "archived_data") == raw_files
    assert not read_file_tree(tmp_path / "raw_data")


def test_publish_writes_nothing_if_source_is_missing_columns(spark, tmp_path):
    root = write_files(
        tmp_path, SAMPLE_DELIVERY | {layout.get_play_file_path(3): ["user_id"]}
    )
    files_before = read_file_tree(tmp_path)
    with pytest.raises(InputError, match="track_id, listen_time"):
        publish_all_sources(spark, root)
    assert read_file_tree(tmp_path) == files_before
