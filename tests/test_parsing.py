"""Test parsing of raw input text. The malformed values are synthetic."""

import csv
import io
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from playtally.functions.csv_text import field_value, parse_header, split_fields
from playtally.functions.dates import utc_date, utc_hour
from playtally.functions.keys import item_key
from playtally.functions.parsing import parse_as_type, parse_iso_timestamp
from tests.compare import to_sorted_tuples
from tests.samples import create_dataframe, june_date

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)

PARSING_CASES = {
    "timestamp": {
        "2024-06-25 08:30:00": datetime(2024, 6, 25, 8, 30),
        "2024-06-25T08:30:00": datetime(2024, 6, 25, 8, 30),
        "\t2024-06-25 08:30:00 ": datetime(2024, 6, 25, 8, 30),
        "2024-06-25 08:30:00.1234567": datetime(2024, 6, 25, 8, 30, 0, 123456),
        "2024-06-25T00:30:00+02:00": datetime(2024, 6, 24, 22, 30),
        "2024-06-25T23:30-0530": datetime(2024, 6, 26, 5),
        "2024-06-25 08Z": datetime(2024, 6, 25, 8),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-06": datetime(2024, 6, 1),
        **dict.fromkeys(
            ["", "now", "epoch", "08:30:00", "1719302400", "25/06/2024 08:30"]
        ),
        **dict.fromkeys(["2023-02-29", "0000-00-00 00:00:00", "2024-06-25 24:00:00"]),
        **dict.fromkeys(["2024-06-25 08:30:61", "2024-06-25 08:30:00 CET", "2024-6-5"]),
    },
    "int": {
        " +7 ": 7,
        "007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.0": None,
    },
    "bigint": {
        "2147483648": 2**31,
        "9223372036854775808": None,
        "1e3": None,
        "٣": None,
    },
    "double": {
        **{" 2.15e5\t": 215000.0, ".5": 0.5, "-5.": -5.0},
        **dict.fromkeys(["NaN", "Infinity", "5d", "0x1p3", "0,5", "3:45", "."]),
    },
    "date": {
        "2024-06-25": june_date(25),
        "2024-06-31": None,
        "2024-06": None,
        "2024-06-25 08": None,
    },
    "boolean": {"TRUE": True, "false": False, " true": None, "1": None, "yes": None},
}


def evaluate_expression(spark, expression: Column, texts) -> list:
    df = create_dataframe(spark, list(enumerate(texts)), place="int", text="string")
    return [
        value
        for _, value in to_sorted_tuples(df.select("place", expression.alias("value")))
    ]


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_text_is_parsed_strictly_in_any_time_zone(awkward_spark, kind):
    texts = [*PARSING_CASES[kind], None]
    parsed = dict(
        zip(
            texts,
            evaluate_expression(awkward_spark, parse_as_type("text", kind), texts),
        )
    )
    assert parsed == {**PARSING_CASES[kind], None: None}


@HYPOTHESIS_SETTINGS
@given(
    cases=st.lists(
        st.tuples(
            st.datetimes(datetime(1950, 1, 1), datetime(2100, 1, 1)),
            st.none() | st.integers(-14 * 60, 14 * 60),
            st.sampled_from(" T"),
        ),
        min_size=50,
    )
)
def test_iso_timestamps_round_trip(awkward_spark, cases):
    def format_timestamp(
        utc: datetime, offset_minutes: int | None, separator: str
    ) -> str:
        if offset_minutes is None:
            return utc.isoformat(separator)
        zone = timezone(timedelta(minutes=offset_minutes))
        return utc.replace(tzinfo=timezone.utc).astimezone(zone).isoformat(separator)

    texts = [format_timestamp(*case) for case in cases]
    assert evaluate_expression(awkward_spark, parse_iso_timestamp("text"), texts) == [
        utc for utc, *_ in cases
    ]


def test_dates_and_hours_are_extracted_in_utc(awkward_spark):
    texts = [
        ("1969-12-31 23:59:59.5",),
        ("2024-06-25 00:00:00",),
        ("2024-06-25 23:59:59.999999",),
    ]
    timestamps = create_dataframe(awkward_spark, texts, text="string").select(
        parse_iso_timestamp("text").alias("at")
    )
    date_parts = timestamps.select(
        utc_date("at").alias("date"), utc_hour("at").alias("hour")
    )
    assert to_sorted_tuples(date_parts) == [
        (date(1969, 12, 31), 23),
        (june_date(25), 0),
        (june_date(25), 23),
    ]


@HYPOTHESIS_SETTINGS
@given(
    records=st.lists(
        st.lists(st.text('ab ,"\\é#', max_size=6), min_size=1), min_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    fields = F.transform(split_fields(F.col("text")), field_value)
    expected = [[field or None for field in record] for record in records]
    assert (
        evaluate_expression(spark, fields, buffer.getvalue().splitlines()) == expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    title = 'la, "la" ' * 20_000
    line = '1,"' + title.replace('"', '""') + '"'
    assert evaluate_expression(
        spark, field_value(split_fields(F.col("text"))[1]), [line]
    ) == [title]


def test_parse_header_strips_bom_and_quotes_but_preserves_spaces(spark):
    names = evaluate_expression(
        spark, parse_header(F.col("text")), ['\ufeff"a", b,,"c,d"', None]
    )
    assert names == [["a", " b", None, "c,d"], []]


def test_composite_key_is_null_if_any_component_is_null(spark):
    fields = {
        "track_genre": "string",
        "date": "date",
        "track_id": "string",
        "rank": "int",
    }
    df = create_dataframe(
        spark, [("r#b", june_date(5), "a", 1), (None, june_date(5), "a", 2)], **fields
    )
    key_names = ("date_rank_key", "genre_date_key", "genre_date_song_key")
    assert to_sorted_tuples(
        df.select(*(item_key(name).alias(name) for name in key_names))
    ) == [
        ("2024-06-05#1", "r#b#2024-06-05", "r#b#2024-06-05#a"),
        ("2024-06-05#2", None, None),
    ]
