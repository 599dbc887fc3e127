"""Check that approximate aggregates stay within their documented error bounds."""

import math

import pytest

from playtally.reports import estimates
from tests.compare import run_sql, to_sorted_tuples
from tests.samples import june_date, make_song_row, write_tables

LISTENERS_PER_PERIOD_SQL = """WITH $play_views
    SELECT period, CASE period WHEN 'week' THEN date_trunc('week', date)
        WHEN 'month' THEN date_trunc('month', date) END::DATE, track_genre, count(DISTINCT user_id)
    FROM (SELECT *, unnest(['week', 'month', 'all']) AS period FROM joined_plays) GROUP BY ALL"""
SECONDS_PER_LISTENER_SQL = """WITH $play_views
    SELECT date, track_genre, list(total ORDER BY total)
    FROM (SELECT date, track_genre, user_id, sum(seconds) AS total FROM joined_plays GROUP BY ALL)
    WHERE total IS NOT NULL GROUP BY ALL"""
PLAYS_PER_TRACK_SQL = """WITH $play_views
    SELECT date_trunc('week', date)::DATE AS week, track_id, count(*),
        sum(count(*)) OVER (PARTITION BY week)::BIGINT
    FROM clean_plays GROUP BY week, track_id"""


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory) -> str:
    """Write one genre and week with too many listeners and tracks for a sketch to count exactly."""

    def make_track_id(n: int) -> str:
        return f"hit {math.isqrt(n % 3001)}" if n % 3 == 0 else f"rare {n % 40_000}"

    plays = [
        (
            n % 50_021,
            make_track_id(n),
            f"2024-06-{24 + n % 2}",
            1 + n % 3,
            june_date(26),
        )
        for n in range(120_000)
    ]
    track_ids = sorted({track_id for _, track_id, *_ in plays})
    songs = [
        make_song_row(track_id, "rock", str(index))
        for index, track_id in enumerate(track_ids)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), plays=plays, songs=songs)


@pytest.fixture(params=["small_tables", "odd_tables", "empty_tables", "crowded_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def collect_by_group(table) -> dict:
    return {tuple(group): value for *group, value in to_sorted_tuples(table)}


def assert_close_counts(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[group] - count), count) for group, count in exact.items()]
    assert all(error <= max(3, 0.1 * count) for error, count in errors)
    assert sum(error <= max(1, 0.04 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_approx_daily_listeners_are_within_error_bounds(spark, tables):
    sql = """WITH $play_views
        SELECT date, track_genre, unique_listeners FROM genre_days WHERE source_no IS NULL"""
    estimated = collect_by_group(estimates.approx_unique_listeners(spark, tables))
    assert_close_counts(estimated, collect_by_group(run_sql(sql, tables)))


def test_listener_rollup_reads_only_stored_sketches(spark, tables, tmp_path):
    rollup_df = estimates.listener_sketch_rollup(spark, tables, f"{tmp_path}/sketches")
    assert all("/sketches/" in file for file in rollup_df.inputFiles())
    assert_close_counts(
        collect_by_group(rollup_df),
        collect_by_group(run_sql(LISTENERS_PER_PERIOD_SQL, tables)),
    )


def test_quantile_rank_error_is_at_most_one_percent(spark, tables):
    exact = collect_by_group(run_sql(SECONDS_PER_LISTENER_SQL, tables))
    rows = to_sorted_tuples(estimates.approx_listening_time_quantiles(spark, tables))
    assert len(rows) == len(exact)
    for day, genre, count, *estimated in rows:
        totals = exact[day, genre]
        assert count == len(totals) and estimated == sorted(estimated)
        for quantile, seconds in zip((0.5, 0.9, 0.99), estimated):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert pytest.approx(seconds) in totals[max(min_rank - 1, 0) : max_rank]


def test_heavy_hitters_include_frequent_tracks_and_exclude_rare_tracks(spark, tables):
    rows = to_sorted_tuples(estimates.heavy_hitter_tracks(spark, tables))
    heavy_hitters = {(week, track_id): counts for week, track_id, *counts in rows}
    assert len(heavy_hitters) == len(rows)
    for week, track_id, count, total in to_sorted_tuples(
        run_sql(PLAYS_PER_TRACK_SQL, tables)
    ):
        if reported_counts := heavy_hitters.pop((week, track_id), None):
            assert count >= 0.004 * total
            assert reported_counts == [pytest.approx(count, abs=0.001 * total), total]
        else:
            assert count < 0.005 * total
    assert not heavy_hitters
