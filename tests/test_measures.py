"""Daily genre measures computed from processed plays."""

import pytest

from playtally.operators import kpis
from tests.samples import create_dataframe
from tests.test_data_volume import get_executed_plan


@pytest.mark.parametrize("small", [True, False])
def test_large_input_shuffles_user_ids_without_partial_sums(spark, monkeypatch, small):
    monkeypatch.setattr(kpis, "fits_one_task", lambda _: small)
    rows = [("rock", 1, 10.0), ("rock", 1, 20.0), ("rock", 1, None), ("rock", 2, 0.0)]
    rows += [("rock", 3, None), (None, 1, None)]
    plays_df = create_dataframe(
        spark, rows, track_genre="string", user_id="bigint", duration_seconds="double"
    )
    measures_df = kpis.measures_of_processed(
        plays_df.selectExpr("*", "DATE '2024-06-25' AS listen_date")
    )
    user_id_nodes = [
        node
        for node in get_executed_plan(measures_df).splitlines()
        if "user_id" in node
    ]
    assert user_id_nodes and any("sum(" in node for node in user_id_nodes) == small
    measures_by_genre = {genre: values for _, genre, *values in measures_df.collect()}
    assert measures_by_genre == {"rock": [5, 3, 30.0, 15.0], None: [1, 1, None, None]}
