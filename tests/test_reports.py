"""Test reports on nine synthetic plays against hand-computed values. 3 June 2024 is a Monday."""

import pytest

from playtally.catalog import find_queries
from tests.compare import to_sorted_tuples
from tests.samples import june_date, make_song_row, write_tables

# (user_id, track_id, play day, play hour, delivery day). The third row is a redelivered duplicate.
PLAYS = [
    (1, "a", 3, 8, 4),
    (2, "a", 3, 8, 4),
    (2, "a", 3, 8, 20),
    (2, "a", 3, 9, 4),
    (1, "b", 4, 8, 5),
    (1, "b", 10, 8, 11),
    (1, "b", 11, 8, 12),
    (2, "a", 17, 8, 18),
    (3, "b", 17, 8, 18),
]
# User 1 appears twice in the export, which doubles their plays in reports that count joined rows.
USERS = [
    (1, "Ash", 25, "Norland", june_date(3)),
    (1, "Ash", 25, "Norland", june_date(3)),
    (2, "Bo", 34, "Norland", june_date(5)),
    (3, "Cy", 999, "Sudia", june_date(12)),
]
SONGS = [
    make_song_row("a", "rock", "100000", artists="Kit; Lu"),
    make_song_row("b", "jazz", "200000", artists="Lu"),
]
FEED = [
    "n,big,x,flag,day,at,none",
    "1,1,1,TRUE,2024-06-03,2024-06-03,",
    ",3000000000,.5,false,,2024-06-03 08:00",
]

# Query name -> (filter condition, expected rows).
EXPECTED_REPORTS = {
    "audience_cube": (
        "level IN (5, 7)",
        [
            (5, None, 20, None, 8, 1, 1400),
            (5, None, 30, None, 4, 1, 400),
            (5, None, None, None, 1, 1, 200),
            (7, None, None, None, 13, 3, 2000),
        ],
    ),
    "trending_genres": (
        "date >= '2024-06-10'",
        [
            (june_date(10), "jazz", 4, 0, None, 1),
            (june_date(11), "jazz", 4, 2, 2, 1),
            (june_date(17), "jazz", 3, 4, 0.75, 1),
            (june_date(17), "rock", 1, 0, None, 2),
        ],
    ),
    "song_chart_movement": (
        "true",
        [
            (june_date(3), 1, "a", 4, None, 1, 1),
            (june_date(3), 2, "b", 1, None, 2, 1),
            (june_date(10), 1, "b", 2, 2, 1, 2),
            (june_date(17), 1, "a", 1, None, 1, 2),
            (june_date(17), 2, "b", 1, 1, 1, 3),
        ],
    ),
    "top_artists": (
        "date IN ('2024-06-03', '2024-06-17')",
        [
            (june_date(3), 1, "Kit", 4, 2),
            (june_date(3), 2, "Lu", 4, 2),
            (june_date(17), 1, "Lu", 2, 2),
            (june_date(17), 2, "Kit", 1, 1),
        ],
    ),
    "rolling_active_users": (
        "true",
        [
            (june_date(3), 2, 2, 2, 1),
            (june_date(4), 1, 2, 2, 0.5),
            (june_date(10), 1, 1, 2, 0.5),
            (june_date(11), 1, 1, 2, 0.5),
            (june_date(17), 2, 3, 3, 2 / 3),
        ],
    ),
    "listening_streaks": (
        "true",
        [
            (1, 2, 2, june_date(3), 0),
            (2, 2, 1, june_date(3), 1),
            (3, 1, 1, june_date(17), 1),
        ],
    ),
    "signup_cohort_retention": (
        "true",
        [
            (june_date(3), 0, 2, 2, 1),
            (june_date(3), 1, 2, 1, 0.5),
            (june_date(3), 2, 2, 1, 0.5),
            (june_date(10), 1, 1, 1, 1),
        ],
    ),
    "weekly_listener_turnover": (
        "true",
        [
            (june_date(3), 2, 2, 0, 0, 0),
            (june_date(10), 1, 0, 1, 0, 1),
            (june_date(17), 2, 1, 0, 1, 1),
        ],
    ),
    "delivery_volume_alerts": (
        "delivery_date <= '2024-06-06'",
        [
            (1, june_date(4), 3, None, "normal"),
            (1, june_date(5), 1, 3, "low"),
            (1, june_date(6), 0, 2, "missing"),
        ],
    ),
    "kpi_restatements": ("late_share > 0", [(june_date(3), "rock", 4, 5, 1, 1, 0.2)]),
    "repeat_play_inflation": ("repeat_share > 0", [(june_date(3), "rock", 4, 3, 0.25)]),
    "top_listener_share": (
        "date <= '2024-06-04'",
        [(june_date(3), "rock", 2, 3, 0.75), (june_date(4), "jazz", 1, 1, 1)],
    ),
    "infer_csv_schema": (
        "true",
        [
            ("plays", "new.csv", 1, "n", 1, "int"),
            ("plays", "new.csv", 2, "big", 2, "bigint"),
            ("plays", "new.csv", 3, "x", 2, "double"),
            ("plays", "new.csv", 4, "flag", 2, "boolean"),
            ("plays", "new.csv", 5, "day", 1, "date"),
            ("plays", "new.csv", 6, "at", 2, "timestamp"),
            ("plays", "new.csv", 7, "none", 0, "string"),
        ],
    ),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    plays = [
        (
            user_id,
            track_id,
            f"2024-06-{day:02} {hour:02}:00:00",
            1,
            june_date(delivery_day),
        )
        for user_id, track_id, day, hour, delivery_day in PLAYS
    ]
    lines = [("new.csv", line_number, line) for line_number, line in enumerate(FEED, 1)]
    tables_dir = tmp_path_factory.mktemp("nine-plays")
    return write_tables(
        tables_dir, plays=plays, users=USERS, songs=SONGS, plays_csv=lines
    )


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_values(spark, tables, name):
    condition, expected_rows = EXPECTED_REPORTS[name]
    assert (
        to_sorted_tuples(find_queries()[name](spark, tables).where(condition))
        == expected_rows
    )
