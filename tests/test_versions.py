"""Test joins to versioned dimension snapshots in which most rows are unchanged."""

import re

from playtally.operators import joins
from playtally.operators.sizing import SizedJoinSide
from tests.compare import assert_same_rows
from tests.test_data_volume import get_executed_plan

JOIN_KEYS = ["key", "users_export"]


def facts_and_exports(spark):
    """Create facts (some unmatched) and 20 snapshots with changed, missing and duplicate rows."""
    key_expr = "nullif(id % 5, 4) AS key"
    date_template = "date_from_unix_date(nullif(id div 5 % {}, 3))"
    facts = spark.range(230).selectExpr(
        "id", key_expr, f"{date_template.format(23)} AS users_export"
    )
    snapshots = spark.range(150).where("id % 7 != 0")
    label_expr = "nullif(id % 105 div 40, 1) AS label"
    return facts, snapshots.selectExpr(
        key_expr, label_expr, f"{date_template.format(21)} AS users_export"
    )


def test_snapshots_that_fit_after_compaction_are_broadcast(spark):
    facts, snapshots = facts_and_exports(spark)
    joined = joins.join_dimensions(facts, {"key": SizedJoinSide(snapshots, fits=False)})
    assert "hashpartitioning" not in get_executed_plan(joined)
    assert_same_rows(
        joined, facts.join(snapshots, JOIN_KEYS, "left").select(*facts.columns, "label")
    )


def test_all_versions_of_a_key_are_shuffled_together(spark):
    facts, snapshots = facts_and_exports(spark)
    joined = joins.ordered_join(facts, snapshots, "key", "left", {0: 4}, ["id"], 230)
    shuffles = re.findall(r"hashpartitioning\((.*?)\)", get_executed_plan(joined))
    assert len(shuffles) == 2 and not any("users_export" in keys for keys in shuffles)
    assert_same_rows(
        joined, facts.join(snapshots, JOIN_KEYS, "left").select(*facts.columns, "label")
    )
