"""Evaluate models on held-out data and check that they handle edge-case and empty input."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from playtally.catalog import find_queries
from playtally.models import churn, forecast, genres, segments
from playtally.operators.cleaning import clean_plays
from playtally.sources.tables import read_table
from tests.compare import run_sql, to_sorted_tuples
from tests.samples import (
    create_dataframe,
    july_date,
    june_date,
    make_song_row,
    write_tables,
)

MODELS = find_queries("models")


@pytest.fixture(scope="module")
def one_play_tables(tmp_path_factory) -> str:
    rows_by_table = {
        "plays": [(1, "a", "2024-06-01", 1, june_date(2))],
        "songs": [make_song_row("a", "rock", None)],
    }
    return write_tables(tmp_path_factory.mktemp("one-play"), **rows_by_table)


@pytest.mark.parametrize(
    ("name", "row_counts"),
    {
        "listener_churn_risk": [0, 1, 6],
        "genre_play_forecast": [0, 7, 35],
        "genre_from_audio": [0, 1, 8],
        "listener_taste_segments": [0, 1, 5],
    }.items(),
)
def test_models_return_no_missing_values_for_minimal_and_edge_case_input(
    spark, empty_tables, one_play_tables, odd_tables, name, row_counts
):
    data_dirs = (empty_tables, one_play_tables, odd_tables)
    results = [MODELS[name](spark, data_dir).toArrow() for data_dir in data_dirs]
    assert [result.num_rows for result in results] == row_counts
    for result in results:
        assert result.schema.types == results[0].schema.types
        assert (
            not result.to_pandas()
            .replace([np.inf, -np.inf], np.nan)
            .isna()
            .any(axis=None)
        )


def test_genre_classifier_meets_minimum_accuracy_on_held_out_tracks(
    spark, medium_tables
):
    predicted = genres.genre_from_audio(spark, medium_tables).toArrow()
    sql = """SELECT count(*), avg(list_contains(own, predicted_genre)::INT),
            bool_and(confidence BETWEEN 0 AND 1 AND track_id[1] BETWEEN '0' AND '9')
        FROM predicted JOIN (SELECT track_id, list(track_genre) AS own FROM songs GROUP BY track_id)
            USING (track_id)
        WHERE held_out AND has_genre"""
    ((track_count, accuracy, all_valid),) = to_sorted_tuples(
        run_sql(sql, medium_tables, predicted=predicted)
    )
    assert track_count >= 200 and all_valid
    assert accuracy >= 0.5


def test_within_segment_variance_is_lower_than_total_variance(spark, medium_tables):
    sql = """WITH $play_views
        SELECT user_id, track_genre, count(*) AS n FROM genre_plays GROUP BY ALL"""
    play_counts = (
        run_sql(sql, medium_tables)
        .to_pandas()
        .pivot_table("n", "user_id", "track_genre")
    )
    genre_shares = play_counts.fillna(0).div(play_counts.sum(axis=1), axis=0)
    assignments = (
        segments.listener_taste_segments(spark, medium_tables).toArrow().to_pandas()
    )
    assignments = assignments.set_index("user_id").sort_index()
    assert assignments.genre_plays.to_dict() == play_counts.sum(axis=1).to_dict()
    assert set(assignments.segment) == set(range(8))
    distances = np.linalg.norm(
        genre_shares - genre_shares.groupby(assignments.segment).transform("mean"),
        axis=1,
    )
    assert assignments.distance.to_numpy() == pytest.approx(distances)
    assert (distances**2).sum() <= 0.85 * (
        (genre_shares - genre_shares.mean()) ** 2
    ).to_numpy().sum()


def test_churn_risk_meets_minimum_auc_without_data_leakage(spark, medium_tables):
    rows = to_sorted_tuples(churn.listener_churn_risk(spark, medium_tables))
    sql = """WITH $play_views
        SELECT user_id, count(DISTINCT date) FILTER (date < '2024-07-01') AS active_days,
            DATE '2024-07-01' - max(date) FILTER (date < '2024-07-01'),
            NOT bool_or(date BETWEEN '2024-07-01' AND '2024-07-14')
        FROM clean_plays GROUP BY user_id HAVING active_days > 0"""
    assert [row[:4] for row in rows] == to_sorted_tuples(run_sql(sql, medium_tables))
    risks_by_label = defaultdict(list)
    for *_, churned, risk in rows:
        risks_by_label[churned].append(risk)
    roc_auc = (
        np.sign(np.subtract.outer(risks_by_label[True], risks_by_label[False])).mean()
        + 1
    ) / 2
    assert roc_auc >= 0.7

    pre_cutoff_df = clean_plays(read_table(spark, medium_tables, "plays")).where(
        "date < '2024-07-01'"
    )
    pre_cutoff_risks = [
        risk
        for *_, risk in to_sorted_tuples(churn.churn_risk(pre_cutoff_df, july_date(1)))
    ]
    assert pre_cutoff_risks == pytest.approx([risk for *_, risk in rows])


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, medium_tables):
    sql = "WITH $play_views SELECT track_genre, date, count(*) FROM genre_plays GROUP BY ALL"
    play_counts = Counter(
        {
            (genre, day): n
            for genre, day, n in to_sorted_tuples(run_sql(sql, medium_tables))
        }
    )
    rows = to_sorted_tuples(forecast.genre_play_forecast(spark, medium_tables))
    assert [row[:4] for row in rows] == [
        (
            genre,
            july_date(day),
            play_counts[genre, july_date(day)],
            play_counts[genre, july_date(day - 7)],
        )
        for genre in sorted({genre for genre, day in play_counts if day < july_date(8)})
        for day in range(8, 15)
    ]
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert predicted.min() >= 0
    assert abs(predicted - actual).sum() <= abs(baseline - actual).sum()


def test_forecast_follows_weekly_seasonality_and_ignores_future_data(spark):
    def get_seasonal_count(day: date) -> int:
        return 10 * (1 + day.weekday())

    training_dates = [july_date(8) - timedelta(days=lag) for lag in range(1, 18)]
    rows = [(day, "rock", get_seasonal_count(day)) for day in training_dates] + [
        (july_date(9), "rock", 10**6)
    ]
    daily_df = create_dataframe(
        spark, rows, date="date", track_genre="string", listen_count="bigint"
    )
    predicted = dict(
        to_sorted_tuples(
            forecast.forecast_week(daily_df, july_date(8)), "date", "forecast_count"
        )
    )
    assert predicted == pytest.approx(
        {july_date(day): get_seasonal_count(july_date(day)) for day in range(8, 15)}
    )
