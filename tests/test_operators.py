"""Test operators against brute-force reference implementations and check their query plans."""

import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from playtally.operators import sizing, tallies
from playtally.operators.bloom import apply_bloom_filter
from playtally.operators.graphs import find_connected_components, page_rank
from playtally.operators.joins import hot_keys, join_dimensions, salted_join
from playtally.operators.ranking import exact_median, rank_within_large_groups
from playtally.operators.values import split_into_chunks
from playtally.reports import daily, playback
from playtally.schemas import RAW_PLAY_FIELDS, SONG_FIELDS
from playtally.sources.tables import read_inputs
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.samples import create_dataframe, june_date, make_song_row


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def create_skewed_facts(spark, num_rows: int) -> DataFrame:
    """Create a fact table where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 1000 END AS key"
    return spark.range(num_rows, numPartitions=16).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(awkward_spark, how):
    facts = create_skewed_facts(awkward_spark, 300)
    labels = [(0, "hit"), (0, "hit again"), (2, "two"), (None, "no key")]
    dimension = create_dataframe(awkward_spark, labels, key="bigint", label="string")
    salted = salted_join(facts, dimension, "key", how, {0: 4, None: 2})
    assert_same_rows(salted, facts.join(dimension, "key", how))


def test_hot_keys_are_detected_and_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    facts = create_skewed_facts(session, 600_000)
    dimension = session.range(1000).toDF("key")
    detected_keys = hot_keys(facts.withColumn("other", F.lit("same")), ["key", "other"])
    assert detected_keys == {"key": {0: 256, None: 128}, "other": {"same": 512}}
    joined = join_dimensions(facts, {"key": dimension})
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 600_000 / 8


def test_dimensions_are_broadcast_only_within_size_limit(
    spark, awkward_spark, odd_tables, plan
):
    assert "BroadcastHashJoin" in plan(daily.explore_joined_plays(spark, odd_tables))
    assert "Broadcast" not in plan(
        daily.explore_joined_plays(awkward_spark, odd_tables)
    )


@pytest.mark.parametrize("rows, title_bytes", [(700_000, 1000), (3000, 100_000)])
def test_small_file_with_large_uncompressed_size_is_not_broadcast(
    spark, tmp_path, plan, rows, title_bytes
):
    columns = ("string(id) AS track_id", f"repeat('a', {title_bytes}) AS title")
    spark.range(rows).selectExpr(*columns).write.parquet(f"{tmp_path}/titles")
    titles = spark.read.parquet(f"{tmp_path}/titles")
    plays = spark.range(5).selectExpr("string(id) AS track_id", "1 AS listen_count")
    assert sizing.estimate_plan_bytes(titles) < 10 << 20
    assert "Broadcast" not in plan(join_dimensions(plays, {"track_id": titles}))
    assert "Broadcast" not in plan(tallies.join_catalog(plays, titles))
    short_titles = titles.withColumn("title", F.left("title", F.lit(10)))
    assert "BroadcastHashJoin" in plan(
        join_dimensions(plays, {"track_id": short_titles})
    )


def test_catalog_counts_with_large_uncompressed_size_are_not_broadcast(
    spark, odd_tables, tmp_path, plan
):
    genre_expr = "concat(id, repeat('a', 100000)) AS track_genre"
    songs = spark.range(3000).selectExpr(
        "string(id) AS track_id", genre_expr, "'1' AS duration_ms"
    )
    songs.write.parquet(f"{tmp_path}/songs", compression="zstd")
    inputs = read_inputs(spark, odd_tables)._replace(
        songs=spark.read.parquet(f"{tmp_path}/songs")
    )
    assert sizing.estimate_plan_bytes(inputs.songs) < 10 << 20
    for totals in (tallies.genre_totals(inputs), tallies.listener_totals(inputs)):
        planned_joins = re.findall(r"(\w+Join)\nLeft keys \[1\]: \[(\w+)", plan(totals))
        assert sorted(planned_joins) == [
            ("BroadcastHashJoin", "user_id"),
            ("SortMergeJoin", "track_id"),
        ]


def test_both_dimensions_are_sized_in_one_job_for_all_joins(spark, odd_tables):
    plays, users, songs = read_inputs(spark, odd_tables)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    weights = tallies.Weights.of(users, songs, "track_genre", "track_name")
    weights.song_totals(plays)
    weights.listener_totals(plays)
    assert scheduler.numTotalJobs() == jobs_before + 1
    assert weights.users.fits and weights.songs.fits


def test_charts_prune_columns_and_apply_rank_limit_before_shuffle(
    spark, odd_tables, plan
):
    plan_text = plan(daily.top_songs(spark, odd_tables))
    assert (
        "ReadSchema: struct<user_id:bigint,track_id:string,listen_time:string>"
        in plan_text
    )
    assert "album_name" not in plan_text
    assert "row_number(), 3, Partial" in plan_text


def test_genre_measures_scan_plays_once(spark, odd_tables, plan):
    assert (
        plan(daily.daily_genre_measures(spark, odd_tables)).count("plays.parquet") == 1
    )


def test_genre_measures_handle_duplicate_keys_and_invalid_durations(spark, odd_tables):
    rows = to_sorted_tuples(daily.daily_genre_measures(spark, odd_tables))
    measures = {(day, genre): tuple(values) for day, genre, *values in rows}
    # Join fan-out: three duplicate plays x two user rows x three rock catalog rows.
    seconds = 3 * 2 * (200 + 200 + 215)
    assert measures[june_date(24), "rock"] == (3 * 2 * 3, 1, seconds, seconds)
    # An unparseable duration gives null seconds, while a track missing from the catalog gives 0.
    assert measures[june_date(25), "jazz"] == (2, 1, None, None)
    assert measures[june_date(30), None] == (1, 1, 0, 0)


def test_concurrency_uses_full_duration_and_play_time_ends_at_next_play(spark):
    starts = [
        (1, "24 23:59:00"),
        (1, "24 23:59:10"),
        (1, "24 23:59:10"),
        (2, "25 00:00:45"),
    ]
    rows = [
        (user_id, "a", f"2024-06-{start}", 1, june_date(26))
        for user_id, start in starts
    ]
    plays = create_dataframe(spark, rows, **RAW_PLAY_FIELDS)
    songs = create_dataframe(
        spark, [make_song_row("a", "rock", "100000")], **SONG_FIELDS
    )
    assert to_sorted_tuples(playback.compute_actual_play_time(plays, songs)) == [
        (june_date(24), "rock", 2, 200, 110, 0.5),
        (june_date(25), "rock", 1, 100, 100, 0),
    ]
    assert to_sorted_tuples(playback.compute_daily_peak_concurrency(plays, songs)) == [
        (june_date(24), 2, datetime(2024, 6, 24, 23, 59, 10)),
        (june_date(25), 2, datetime(2024, 6, 25)),
    ]


def test_72_hour_play_spans_four_days(spark):
    plays = create_dataframe(
        spark, [(1, "a", "2024-06-24 12:00:00", 1, june_date(26))], **RAW_PLAY_FIELDS
    )
    songs = create_dataframe(
        spark, [make_song_row("a", "drone", str(72 * 3_600_000))], **SONG_FIELDS
    )
    assert to_sorted_tuples(playback.compute_daily_peak_concurrency(plays, songs)) == [
        (june_date(24), 1, datetime(2024, 6, 24, 12)),
        *((june_date(day), 1, datetime(2024, 6, day)) for day in (25, 26, 27)),
    ]


def test_bloom_filter_keeps_all_matches_with_few_false_positives_without_shuffling_input(
    awkward_spark, plan
):
    df = awkward_spark.range(300_000)
    lookup_keys = awkward_spark.range(0, 300_000, 10)
    filtered = apply_bloom_filter(df, lookup_keys, ["id"])
    assert plan(filtered).count(
        "hashpartitioning"
    ) == 1 and "BroadcastHashJoin" in plan(filtered)
    matches, false_positives = filtered.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert matches == 30_000 and false_positives < 30


def test_exact_median_matches_median_of_expanded_values(spark):
    rng = random.Random(1)
    rows = [
        (g, rng.uniform(0, 6), rng.randint(1, 4))
        for g in range(40)
        for _ in range(g + 1)
    ]
    rows += [(-1, 0.25, 1), (-1, 900.0, 1), (-2, 5.0, 1000), (-2, 5.25, 1)]
    values_by_group = defaultdict(list)
    for group, value, weight in rows:
        values_by_group[group] += [value] * weight
    histogram = create_dataframe(
        spark, rows, day="int", value="double", weight="bigint"
    )
    medians = dict(to_sorted_tuples(exact_median(histogram, "day", "value", "weight")))
    assert medians == {
        group: statistics.median(values) for group, values in values_by_group.items()
    }


def test_large_groups_are_ranked_without_gaps(spark):
    rng = random.Random(2)
    rows = [(key % 2, rng.randint(1, 5), str(key)) for key in range(900)]
    counts = create_dataframe(spark, rows, chart="int", plays="bigint", key="string")
    ranked = rank_within_large_groups(counts, "chart", "plays", "key")
    expected = [
        (chart, position, plays)
        for chart in (0, 1)
        for position, plays in enumerate(
            sorted((n for c, n, _ in rows if c == chart))[::-1], 1
        )
    ]
    assert to_sorted_tuples(ranked, "chart", "position", "plays") == expected


def test_chunks_preserve_order_and_are_never_empty():
    assert split_into_chunks([1, 2, 3, 4, 5], 2) == [[1, 2], [3, 4, 5]]
    assert split_into_chunks([1, 2], 5) == [[1], [2]]
    assert split_into_chunks([], 3) == []


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_matches_dense_power_iteration(spark, iterations):
    rng, num_nodes = random.Random(3), 30
    weights = Counter(
        (rng.randrange(20), rng.randrange(1, num_nodes)) for _ in range(80)
    )
    weights.update((0, target) for target in range(1, num_nodes))
    adjacency = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        expected = 0.15 / num_nodes + 0.85 * expected @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = create_dataframe(spark, rows, source="int", target="int", weight="bigint")
    scores = to_sorted_tuples(
        page_rank(edges, iterations, 0.85, edges_per_piece=4), "node", "score"
    )
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-12)


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(4).sample(range(100), 100)
    star = [(500, leaf) for leaf in range(200, 300)]
    edges = [*zip(chain, chain[1:]), *star, *star[:5], (900, 900)]
    roots = dict(
        to_sorted_tuples(
            find_connected_components(
                create_dataframe(spark, edges, source="int", target="int")
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )
