"""Triggered pipeline runs: validation, retries and failure isolation between deliveries."""

import gzip
import re

import pytest
from playtally.cli import main
from playtally.definitions import load_sql_definition
from playtally.plans.delivery_outputs import (
    deliveries_with_own_exports,
    run_with_as_of_exports,
)
from playtally.plans.store_load import load_source
from playtally.storage import parquet
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.samples import (
    SAMPLE_DELIVERY,
    read_file_tree,
    july_date,
    june_date,
    write_files,
)


def make_flaky_action(failures: list[Exception]):
    def action() -> str:
        if failures:
            raise failures.pop()
        return "done"

    return action


def test_valid_delivery_is_processed_and_archived(spark, tmp_path):
    root = write_files(tmp_path / "in", SAMPLE_DELIVERY)
    raw_files = read_file_tree(tmp_path / "in/raw_data")
    assert (
        main(["run", root, "--output", f"{tmp_path}/out", "--retry-delay", "0"], spark)
        == 0
    )
    assert read_file_tree(tmp_path / "out/keyed_exports/top_songs/source_no=2")
    assert read_file_tree(tmp_path / "in/archived_data") == raw_files


def test_delivery_processing_is_order_independent_and_idempotent(
    spark, odd_tables, tmp_path
):
    assert run_with_as_of_exports(
        spark, odd_tables, str(tmp_path), [july_date(15)]
    ) == [july_date(15)]
    assert july_date(15) not in run_with_as_of_exports(spark, odd_tables, str(tmp_path))
    run_with_as_of_exports(spark, odd_tables, str(tmp_path), [june_date(26)])
    stored_df = deliveries_with_own_exports(spark, odd_tables, str(tmp_path))
    assert_same_rows(
        stored_df, run_sql(load_sql_definition(deliveries_with_own_exports), odd_tables)
    )
