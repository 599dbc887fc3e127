"""Check that a catalog refresh writes clean plays and finds affected dates without shuffling plays."""

from playtally.plans import catalog_refresh
from playtally.storage import parquet
from tests.test_data_volume import get_executed_plan


def test_catalog_refresh_writes_and_scans_plays_without_shuffle(
    spark, odd_tables, monkeypatch
):
    def spy_write_table(df, path, partition_by=()):
        plans[tuple(partition_by)] = get_executed_plan(df)
        original_write_table(df, path, partition_by)

    def spy_distinct_values(df, column):
        plans[column] = get_executed_plan(df)
        return original_distinct_values(df, column)

    plans = {}
    original_write_table = parquet.write_table
    original_distinct_values = catalog_refresh.distinct_values
    monkeypatch.setattr(parquet, "write_table", spy_write_table)
    monkeypatch.setattr(catalog_refresh, "distinct_values", spy_distinct_values)
    catalog_refresh.catalog_update_refresh(spark, odd_tables)
    assert "Exchange" not in plans["date", "load"]
    assert "hashpartitioning" not in plans["date"]
