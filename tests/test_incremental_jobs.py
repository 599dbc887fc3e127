"""Incremental jobs that read or rewrite a subset of a table's date partitions."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playtally import layout
from playtally.cli import main
from playtally.layout import OutputTables
from playtally.operators.kpis import MEASURES_TABLE, UNIQUE_LISTENERS
from playtally.plans import backfill, catalog_refresh, refresh
from playtally.plans.catalog_history import CatalogHistory, catalog_version_history
from playtally.plans.store_load import read_store
from playtally.plans.store_merges import upsert_last_wins
from playtally.sources.tables import read_inputs, read_table
from playtally.storage import parquet
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.samples import (
    SAMPLE_DELIVERY,
    PLAY_HEADER,
    USER_HEADER,
    read_file_tree,
    july_date,
    june_date,
    write_files,
)


def get_changed_folders(before: dict[str, bytes], after: dict[str, bytes]) -> set[str]:
    return {path.split("/")[0] for path, _ in before.items() ^ after.items()}


def test_add_delivery_rewrites_only_affected_partitions_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    inputs = read_inputs(spark, odd_tables)
    outputs = OutputTables(str(tmp_path))
    table_dir = tmp_path / "kpi_data" / MEASURES_TABLE
    refresh.build_history(inputs.where(F.col("delivery_date") < july_date(15)), outputs)
    files_before = read_file_tree(table_dir)

    affected_dates = refresh.add_delivery(inputs, july_date(15), outputs)
    assert affected_dates == [june_date(24), june_date(25), july_date(14)]
    assert get_changed_folders(files_before, read_file_tree(table_dir)) == {
        f"date={day}" for day in affected_dates
    }

    rows_before_rerun = to_sorted_tuples(spark.read.parquet(str(table_dir)))
    assert main(["refresh", odd_tables, "2024-07-15", outputs.root], spark) == 0
    assert refresh.add_delivery(inputs, june_date(26), outputs) == []
    assert to_sorted_tuples(spark.read.parquet(str(table_dir))) == rows_before_rerun


def test_late_arriving_plays_are_merged_into_stored_aggregates(spark, tmp_path):
    late_plays = {
        layout.get_play_file_path(1): [
            PLAY_HEADER,
            "1,a,2024-06-25 23:00",
            "4,a,2024-06-25 23:00",
        ]
    }
    outputs = OutputTables(f"{tmp_path}/out")
    for delivery_date, files in {
        "2024-06-26": SAMPLE_DELIVERY,
        "2024-07-09": SAMPLE_DELIVERY | late_plays,
    }.items():
        root = write_files(tmp_path / delivery_date, files)
        assert (
            main(["refresh", root, delivery_date, outputs.root, "--store"], spark) == 0
        )
    items_df = read_store(spark, outputs)[UNIQUE_LISTENERS]
    listener_counts = to_sorted_tuples(items_df, "genre_date_key", "unique_listeners")
    assert listener_counts == [("jazz#2024-06-24", 1), ("rock#2024-06-25", 4)]


def test_backfill_rewrites_only_partitions_in_date_range(spark, odd_tables, tmp_path):
    inputs = read_inputs(spark, odd_tables)
    backfill.build_on_time_ranking(inputs, str(tmp_path))
    files_before = read_file_tree(tmp_path)
    assert (
        main(["backfill", odd_tables, str(tmp_path), "2024-06-01", "2024-06-24"], spark)
        == 0
    )
    assert get_changed_folders(files_before, read_file_tree(tmp_path)) == {
        "date=2024-06-01",
        "date=2024-06-24",
    }
    with pytest.raises(ValueError, match="lies after"):
        backfill.backfill(
            "history", *inputs[1:], str(tmp_path), june_date(2), june_date(1)
        )


def test_backfill_prunes_partitions_of_imported_plays(spark, tmp_path, monkeypatch):
    def spy_genre_totals(inputs):
        input_files.extend(inputs.plays.inputFiles())
        return original_genre_totals(inputs)

    input_files = []
    original_genre_totals = backfill.genre_totals
    data_dir = f"{tmp_path}/tables"
    monkeypatch.setattr(backfill, "genre_totals", spy_genre_totals)
    assert (
        main(
            ["import", write_files(tmp_path, SAMPLE_DELIVERY), "2024-06-26", data_dir],
            spark,
        )
        == 0
    )
    assert (
        main(["backfill", data_dir, f"{tmp_path}/ranking", *["2024-06-24"] * 2], spark)
        == 0
    )
    assert {file.split("/")[-3] for file in input_files} == {"date=2024-06-24"}
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/ranking"), "track_genre"
    ) == [("jazz",)]


def test_corrected_delivery_fully_replaces_previous_version(spark, tmp_path):
    outputs = OutputTables(f"{tmp_path}/out")
    for day in (20, 25):
        plays = {layout.get_play_file_path(1): [PLAY_HEADER, f"1,a,2024-06-{day}"]}
        root = write_files(tmp_path / "in", SAMPLE_DELIVERY | plays)
        assert (
            main(["refresh", root, "2024-06-26", outputs.root, "--store"], spark) == 0
        )
    measures_df = spark.read.parquet(outputs.kpi(MEASURES_TABLE))
    assert to_sorted_tuples(measures_df, "date", "listen_count") == [(june_date(25), 2)]
    assert to_sorted_tuples(read_store(spark, outputs)[UNIQUE_LISTENERS], "date") == [
        (june_date(25),)
    ]


def test_catalog_update_rewrites_only_partitions_with_changed_tracks(
    spark, odd_tables, tmp_path, monkeypatch
):
    inputs = read_inputs(spark, odd_tables)
    outputs = OutputTables(str(tmp_path))
    assert main(["recatalog", odd_tables, outputs.root], spark) == 0
    table_dirs = [tmp_path / "processed_data", tmp_path / "kpi_data" / MEASURES_TABLE]
    files_before = [read_file_tree(path) for path in table_dirs]
    updated_songs_df = inputs.songs.where("track_id != 'e'").withColumn(
        "track_name", F.lit("Renamed")
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(catalog_refresh, "measures_of_processed", lambda _: 1 / 0)
        catalog_refresh.apply_catalog_update(outputs.root, updated_songs_df)
    assert catalog_refresh.apply_catalog_update(outputs.root, updated_songs_df) == [
        date(2024, 5, 31)
    ]
    changed_partitions = [
        get_changed_folders(old, read_file_tree(path))
        for old, path in zip(files_before, table_dirs)
    ]
    assert changed_partitions == [{"listen_date=2024-05-31"}, {"date=2024-05-31"}]
    refreshed_df = spark.read.parquet(str(table_dirs[1])).where("refreshed")
    assert to_sorted_tuples(refreshed_df, "track_genre", "listen_count") == [(None, 2)]
    files_before_rerun = read_file_tree(tmp_path)
    assert catalog_refresh.apply_catalog_update(outputs.root, updated_songs_df) == []
    assert read_file_tree(tmp_path) == files_before_rerun


def test_incremental_catalog_history_matches_full_build(spark, odd_tables, tmp_path):
    exports_df = read_table(spark, odd_tables, "song_exports")
    history = CatalogHistory(spark, str(tmp_path))
    for day in (june_date(2), june_date(27), july_date(1), july_date(15)):
        assert history.add(exports_df.where(F.col("export_date") == day)) == [day]
    files_before_rerun = read_file_tree(tmp_path)
    assert (
        history.add(exports_df) == [] and read_file_tree(tmp_path) == files_before_rerun
    )
    assert_same_rows(history.read(), catalog_version_history(spark, odd_tables))
    relisted_df = history.read().where("track_id = 'b' AND track_genre = 'rock'")
    validity_periods = to_sorted_tuples(
        relisted_df, "valid_from", "valid_to", "export_count"
    )
    assert validity_periods == [
        (june_date(2), june_date(27), 1),
        (july_date(1), None, 2),
    ]


def test_interrupted_erasure_resumes_and_deletes_only_closed_accounts(
    spark, odd_tables, tmp_path, monkeypatch
):
    def fail_between_delete_and_rename(df, path: str, *_) -> None:
        parquet.write_table(
            df.drop("delivery_date").limit(0), f"{path}/delivery_date=2024-06-26"
        )
        raise OSError("made-up power cut")

    plays_df = read_table(spark, odd_tables, "plays")
    parquet.write_table(plays_df, str(tmp_path), ["delivery_date"])
    files_before = read_file_tree(tmp_path)
    command = ["erase", odd_tables, str(tmp_path)]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(parquet, "rebuild_partitions", fail_between_delete_and_rename)
        main(command, spark)
    assert main(command, spark) == 0
    is_closed = F.col("user_id").isin(2, 9).eqNullSafe(True)
    assert_same_rows(spark.read.parquet(str(tmp_path)), plays_df.where(~is_closed))
    for file in tmp_path.rglob("*.parquet"):
        assert not {2, 9} & set(pq.ParquetFile(file).read()["user_id"].to_pylist())
    rewritten = {
        f"delivery_date={day}"
        for (day,) in to_sorted_tuples(plays_df.where(is_closed), "delivery_date")
    }
    assert get_changed_folders(files_before, read_file_tree(tmp_path)) == {
        *rewritten,
        "_erasure",
    }


def test_upsert_result_is_independent_of_batching(spark, odd_tables):
    assert_same_rows(
        *(upsert_last_wins(spark, odd_tables, batches) for batches in (1, 6))
    )


def test_imported_deliveries_can_be_queried(spark, tmp_path):
    newer_root = write_files(tmp_path / "newer", SAMPLE_DELIVERY)
    older_root = write_files(
        tmp_path / "older", SAMPLE_DELIVERY | {layout.USERS_FILE: [USER_HEADER]}
    )
    data_dir = f"{tmp_path}/tables"
    result_dir = f"{tmp_path}/result"
    for root, delivery_date in (
        (newer_root, "2024-06-27"),
        (older_root, "2024-06-26"),
        (older_root, "2024-06-26"),
    ):
        assert main(["import", root, delivery_date, data_dir], spark) == 0
    assert (
        main(["query", "input_row_counts", data_dir, "--save", result_dir], spark) == 0
    )
    row_counts = dict(to_sorted_tuples(spark.read.parquet(result_dir)))
    assert row_counts == {"users": 2, "songs": 2, "streams1": 14, "streams2": 2}
    file_counts_df = (
        read_table(spark, data_dir, "landing_files")
        .dropna()
        .groupBy("delivery_date")
        .count()
    )
    assert to_sorted_tuples(file_counts_df) == [(june_date(26), 5), (june_date(27), 5)]
