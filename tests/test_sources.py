"""Test reading source files and tables of raw CSV lines."""

import gzip
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from playtally.reports import feeds, quality
from tests.compare import to_sorted_tuples
from tests.samples import write_tables


def test_skipped_files_and_unparseable_values_are_logged(spark, odd_tables, caplog):
    for scan in (feeds.scan_plays_csv, feeds.scan_users_csv, quality.skip_bad_sources):
        scan(spark, odd_tables)
    assert {
        "skipping short.csv: no listen_time, track_id",
        "skipping moved.csv: columns are added or moved",
        "skipping long.csv: columns are added or moved",
        "3 values of user_id could not be read",
        "2 values of listen_time could not be read",
        "skipping raw_data/streams3/streams3.csv of 2024-06-27: no listen_time, track_id, user_id",
    } <= set(caplog.messages)
