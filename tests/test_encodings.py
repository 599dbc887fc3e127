"""Parquet column encodings of stored tables."""

import pyarrow.parquet as pq
import pytest

from playtally.storage import parquet
from tests.compare import assert_same_rows


@pytest.fixture
def plays(spark):
    """Return sample plays in a new session with Spark's default settings."""
    return (
        spark.newSession()
        .range(0, 300, 1, 1)
        .selectExpr(
            "concat('track', id % 3) AS track_id",
            "'rock' AS track_genre",
            "timestamp_micros(if(id = 0, -62135596800000000, 1719273600000000 + id)) AS listen_time",
            "DATE '2024-06-25' AS listen_date",
        )
    )


def read_column_metadata(table_dir, column_name):
    metadata = pq.read_metadata(next(table_dir.rglob("*.parquet")))
    return metadata.row_group(0).column(metadata.schema.names.index(column_name))


def test_only_low_cardinality_columns_are_dictionary_encoded(plays, tmp_path):
    songs_df = plays.select("track_id", "track_genre")
    assert_same_rows(parquet.overwrite(songs_df, str(tmp_path)), songs_df)
    assert read_column_metadata(tmp_path, "track_genre").has_dictionary_page
    assert not read_column_metadata(tmp_path, "track_id").has_dictionary_page


def test_overwrite_stores_timestamps_losslessly_as_int64(plays, tmp_path):
    stored_df = parquet.overwrite(plays, str(tmp_path), ["listen_date"])
    assert_same_rows(
        *(df.selectExpr("unix_micros(listen_time) t") for df in (stored_df, plays))
    )
    assert read_column_metadata(tmp_path, "listen_time").physical_type == "INT64"


def test_replace_partitions_stores_timestamps_as_int64(plays, tmp_path):
    parquet.replace_partitions(plays, str(tmp_path), ["listen_date"])
    assert read_column_metadata(tmp_path, "listen_time").physical_type == "INT64"
    assert (
        plays.sparkSession.conf.get("spark.sql.parquet.outputTimestampType", None)
        is None
    )
