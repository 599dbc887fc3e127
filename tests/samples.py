"""Small test datasets. All users, songs and malformed values are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playtally import layout
from playtally.schemas import PLAY_FIELDS, SONG_FIELDS, USER_FIELDS
from playtally.sources.tables import TABLE_FIELDS, table_path

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}
PLAY_HEADER, USER_HEADER, SONG_HEADER = map(
    ",".join, (PLAY_FIELDS, USER_FIELDS, SONG_FIELDS)
)


def june_date(day: int) -> date:
    return date(2024, 6, day)


def july_date(day: int) -> date:
    return date(2024, 7, day)


def make_song_row(
    track_id: str | None, genre: str | None, duration_ms: str | None, **overrides
) -> tuple:
    values = {
        "track_id": track_id,
        "track_genre": genre,
        "duration_ms": duration_ms,
        **overrides,
    }
    return tuple(values.get(name) for name in SONG_FIELDS)


def _to_arrow_table(fields: Mapping[str, str], rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in fields.items()})
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], **fields: str
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(fields, rows))


def write_tables(output_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write every table to `output_dir` as Parquet. Tables not in `rows` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, fields in TABLE_FIELDS.items():
        pq.write_table(
            _to_arrow_table(fields, rows.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def write_files(root: Path, files: Mapping[str, Sequence[str] | None]) -> str:
    """Write text files under `root` from a path-to-lines mapping, skipping None values."""
    for path, lines in files.items():
        if lines is not None:
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_text(
                "".join(f"{line}\n" for line in lines), encoding="utf-8"
            )
    return str(root)


def read_file_tree(root: Path) -> dict[str, bytes]:
    return {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }


def _format_csv_line(values: tuple) -> str:
    return ",".join("" if value is None else str(value) for value in values)


# Raw files for one delivery. On 25 June, source 1 has three rock plays and source 2 has one.
SAMPLE_DELIVERY = {
    layout.USERS_FILE: [
        USER_HEADER,
        '1,"Ash, Jr.",30,Norland,2024-01-01',
        "2,Bo,old,Sudia,never",
    ],
    layout.SONGS_FILE: [
        SONG_HEADER,
        _format_csv_line(
            make_song_row("a", "rock", "200000", id=1, track_name='"The ""A"" Side"')
        ),
        _format_csv_line(make_song_row("b", "jazz", "100000", id=2, track_name="Bee")),
    ],
    layout.get_play_file_path(1): [
        PLAY_HEADER,
        "1,a,2024-06-25 08:00:00",
        "1,a,2024-06-25 09:00:00",
        "2,a,2024-06-25 10:00:00",
        "2,b,2024-06-24 10:00:00",
        "2,unlisted,2024-06-25 11:00:00",
        "x,a,2024-06-25 12:00:00",
        "1,a,yesterday",
    ],
    layout.get_play_file_path(2): [
        "listen_time,device,track_id,user_id",
        "2024-06-25T12:00:00Z,car,a,3",
    ],
    layout.get_play_file_path(3): [PLAY_HEADER],
}

_PLAYS = [
    # Session boundaries: a gap of exactly 30 minutes, a gap just over that, and tied timestamps.
    (1, "a", "2024-06-25 08:00:00", 1, june_date(26)),
    (1, "b", "2024-06-25 08:30:00", 2, june_date(26)),
    (1, "c", "2024-06-25 08:30:00", 2, june_date(26)),
    (1, "a", "2024-06-25 09:00:00.000001", 3, june_date(26)),
    # The same play duplicated across three timestamp formats, sources and deliveries.
    (2, "a", "2024-06-24 23:50:00", 1, june_date(25)),
    (2, "a", "2024-06-25T01:50:00+02:00", 2, june_date(27)),
    (2, "a", " 2024-06-24T23:50:00Z ", 3, july_date(15)),
    # A late-arriving play that merges two sessions across midnight.
    (2, "d", "2024-06-25 00:45:00", 1, june_date(26)),
    (2, "b", "2024-06-25 00:15:00", 1, july_date(2)),
    # Unknown users and tracks, clock skew, a date-only timestamp and a month boundary.
    (7_000_000_000, "A", "2024-06-25 12:00:00", 1, june_date(24)),
    (7_000_000_000, " a", "2024-06-25", 1, june_date(26)),
    (9, "", "2024-06-30 23:59:59.999", 2, july_date(1)),
    (9, "c", "2024-07-01 00:00:00", 2, july_date(2)),
    (3, "e", "2024-05-31 10:00", 3, june_date(1)),
    (3, "e", "2024-05-31 10:05:00", 3, june_date(27)),
    (3, "f", "2024-06-01 10:00:00", 3, july_date(2)),
    (3, "g", "2024-07-09 10:00:00", 1, july_date(10)),
    (1, "d", "2024-07-14 10:00:00", 1, july_date(15)),
    # Source IDs outside the usual range of 1-3.
    (1, "d", "2024-07-14 10:10:00", -1, july_date(15)),
    (1, "d", "2024-07-14 10:20:00", 10, july_date(15)),
    # Late-arriving plays that displace a song from its top-N ranking.
    *[(4, "g", f"2024-06-25 15:0{minute}:00", 1, july_date(15)) for minute in range(9)],
    *[(4, "f", f"2024-06-25 15:1{minute}:00", 1, july_date(15)) for minute in range(9)],
    # Invalid plays. The 28 June delivery has no valid plays.
    (None, "a", "2024-06-25 08:00:00", 1, june_date(26)),
    (None, None, None, 2, june_date(28)),
    (1, None, "2024-06-25 08:00:00", 2, june_date(28)),
    (1, "a", None, 3, june_date(26)),
    *[
        (1, "a", text, 3, june_date(26))
        for text in ("", "25/06/2024 08:00", "2024-02-30", "1719302400")
    ],
]
_USERS = [
    (1, "Ash", 30, "Norland", june_date(3)),
    (1, "Ash", 30, "Norland", june_date(3)),
    (2, "Bo", 19, "Sudia", june_date(25)),
    (2, "Bo", 20, "sudia ", None),
    (3, None, 999, None, july_date(1)),
    (4, "Dee", None, "Norland", None),
    (5, "Never plays", 120, "Norland", june_date(4)),
    (None, "Nobody", 1, "Norland", june_date(4)),
    (None, "Nobody", 1, "Norland", june_date(4)),
]
_SONGS = [
    make_song_row(
        "a",
        "rock",
        "200000",
        id=1,
        track_name="One",
        artists="Kit; Lu;;Kit",
        energy="0.5",
    ),
    make_song_row(
        "a",
        "rock",
        "200000",
        id=2,
        track_name="One",
        artists="Kit; Lu;;Kit",
        energy="0.5",
    ),
    make_song_row(
        "a",
        "rock",
        "2.15e5",
        id=None,
        track_name="One (Live)",
        artists="Kit",
        explicit="TRUE",
    ),
    make_song_row(
        "a", "r#b", " 1000 ", id=1, track_name=None, artists="KIT", explicit=" true"
    ),
    make_song_row(
        "b",
        "rock",
        None,
        id=3,
        track_name=" ONE (live)",
        artists="kit ",
        explicit="False",
    ),
    make_song_row(
        "b", None, "3:45", id=4, track_name="Ünter", artists="Mo", energy="0,5"
    ),
    make_song_row(
        "c", "jazz", "unknown", id=5, track_name="ünter", artists="mo", tempo=99.5
    ),
    make_song_row(
        "d", "Jazz", "0", id=6, track_name=" ", artists="Mo", danceability="NaN"
    ),
    make_song_row(
        "e", "ジャズ", "3600000", id=7, track_name=" ", artists="Mo", valence="1d"
    ),
    make_song_row("f", "rock", "1", id=8, track_name="Six", popularity="+7."),
    make_song_row("g", "rock", ".5", id=9, track_name="Six", loudness="-3.5"),
    make_song_row("unplayed", "folk", "5000", id=10, track_name="Unter", artists="Mo"),
    make_song_row(None, "rock", "1000", id=11, track_name="One", artists="Kit"),
    make_song_row(None, None, None),
]
# User 2 is deleted, 4 is missing from one export, and 9 is only in the first. Exports start on 2 June.
_USER_EXPORTS = {
    june_date(2): [*_USERS, (9, "Gone", 50, "Norland", june_date(1))],
    june_date(26): [*_USERS[:5], (1, "Ash", 31, "Sudia", june_date(3))],
    july_date(10): [user for user in _USERS if user[0] != 2],
}
# Track b is deleted and then restored. In the last export, d changes genre, g loses a duplicate
# row, and f is retitled but keeps its genre and duration.
_SONG_EXPORTS = {
    june_date(2): _SONGS,
    june_date(27): [row for row in _SONGS if row[1] != "b"],
    july_date(1): [*_SONGS, _SONGS[10]],
    july_date(15): [
        *(row for row in _SONGS if row[1] not in ("d", "f")),
        make_song_row("d", "blues", "0", id=6),
        make_song_row("f", "rock", "1", id=8, track_name="Seven"),
    ],
}
_HEADERS = {path: lines[0] for path, lines in SAMPLE_DELIVERY.items()}
_DELIVERIES = {
    june_date(1): _HEADERS
    | {"raw_data/_READY": None, "raw_data/x/raw_data/old [1].csv": PLAY_HEADER},
    june_date(25): {
        layout.get_play_file_path(1): PLAY_HEADER,
        "raw_data_old/streams2/streams2.csv": PLAY_HEADER,
    },
    june_date(26): _HEADERS
    | {layout.get_play_file_path(1): '\ufeff"user_id","track_id",listen_time,user_id'},
    june_date(27): _HEADERS
    | {
        layout.get_play_file_path(2): None,
        layout.get_play_file_path(3): "User_id, track_id",
    },
    june_date(28): _HEADERS | {"raw_data/": None, "raw_data/streams1/": None},
    june_date(29): _HEADERS | {"archived_data/earlier.csv": PLAY_HEADER},
    june_date(30): {"notes.txt": "hello"},
    july_date(2): {layout.get_play_file_path(1): " "},
    july_date(15): _HEADERS | {layout.USERS_FILE: '"user_id,user_name",user_age'},
}
_PLAY_FILES = {
    "usual.csv": [
        *SAMPLE_DELIVERY[layout.get_play_file_path(1)],
        "",
        PLAY_HEADER,
        "1",
        " 007 ,b,2024-06-25,more",
    ],
    "moved.csv": SAMPLE_DELIVERY[layout.get_play_file_path(2)],
    "quoted.csv": [
        '\ufeff"track_id",user_id,listen_time,user_id',
        '"a","2","2024-06-26 10:00:00",5',
        '"",2,2024-06-26,5',
        "a,9223372036854775808,2024-06-26,3000000000",
    ],
    "short.csv": ["user_id,,flag,since", "1,,TRUE,2023", "2024,,false,2024-06-25"],
    "bare.csv": [PLAY_HEADER],
}
_USER_FILES = {
    "usual.csv": [
        *SAMPLE_DELIVERY[layout.USERS_FILE],
        '1,"""Q"" ",3000000000, Norland ,2024-02-30',
    ],
    "moved.csv": [
        "user_name,user_id,user_age,user_country,created_at",
        "Cy,3,1,X,2024-01-01",
    ],
    "long.csv": [f"{USER_HEADER},plan", "3,Cy,1,X,2024-01-01,free"],
}
_SONG_FILES = {
    "usual.csv": [
        *SAMPLE_DELIVERY[layout.SONGS_FILE],
        _format_csv_line(
            make_song_row(
                "a", "folk", "3:45", id="x", tempo=" 1e2 ", instrumentalness="NaN"
            )
        ),
    ],
    "capitals.csv": [
        SONG_HEADER.upper(),
        _format_csv_line(make_song_row("a", "pop", "1")),
    ],
}


def _build_numbered_lines(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Return (path, line number, line) rows in reverse order, with gaps in the numbering.

    Header detection must not depend on row order or contiguous line numbers.
    """
    rows = [
        (path, 3 + 2 * i, line)
        for path, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return rows[::-1]


EDGE_CASE_TABLES = {
    "plays": _PLAYS,
    "users": _USERS,
    "songs": _SONGS,
    "user_exports": [
        (*row, day) for day, rows in _USER_EXPORTS.items() for row in rows
    ],
    "song_exports": [
        (*row, day) for day, rows in _SONG_EXPORTS.items() for row in rows
    ],
    "store_capacity": [("top_genres", 400), ("unused", 1)],
    "landing_files": [
        (day, path, header, datetime(day.year, day.month, day.day, 2))
        for day, headers in _DELIVERIES.items()
        for path, header in headers.items()
    ],
    "plays_csv": _build_numbered_lines(_PLAY_FILES),
    "users_csv": _build_numbered_lines(_USER_FILES),
    "songs_csv": _build_numbered_lines(_SONG_FILES),
}
