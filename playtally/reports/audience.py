"""Audience reports by genre: demographics, overlap and growth."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.operators import tallies
from playtally.operators.enrichment import genre_plays
from playtally.operators.kpis import TOP_GENRES_PER_DAY
from playtally.operators.overlap import compute_label_overlap
from playtally.operators.ranking import build_rank_order, rank_within_groups
from playtally.operators.sizing import with_join_hint
from playtally.sources.tables import Inputs, read_inputs, read_tables

VALID_AGE_RANGE = (1, 120)


def build_country_charts(inputs: Inputs, limit: int = TOP_GENRES_PER_DAY) -> DataFrame:
    """Return the top genres per day and country, with their share of the country's daily plays."""
    group_cols = ["date", "user_country"]
    counts = tallies.genre_totals(inputs, user_attributes=["user_country"])
    share = F.col("listen_count") / F.sum("listen_count").over(
        Window.partitionBy(*group_cols)
    )
    order_by = build_rank_order("listen_count", "track_genre")
    chart = rank_within_groups(
        counts.withColumn("country_share", share), group_cols, order_by, "rank", limit
    )
    return chart.select(
        *group_cols, "rank", "track_genre", "listen_count", "country_share"
    )


def top_genres_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played genres per listener country and day."""
    return build_country_charts(read_inputs(spark, data_dir))


def _build_demographic_cells(users: DataFrame) -> DataFrame:
    """Collect the distinct ``cells`` of the country-by-age cube that each user belongs to."""
    age = F.col("user_age")
    decade = F.when(age.between(*VALID_AGE_RANGE), age - age % 10)
    grouping_sets = [
        ["user_country", "age_decade"],
        ["user_country"],
        ["age_decade"],
        [],
    ]
    cell = F.struct("level", "user_country", "age_decade", "copies")
    return (
        users.dropna(subset="user_id")
        .withColumn("age_decade", decade)
        .groupingSets(
            [["user_id", *cols] for cols in grouping_sets], "user_id", *grouping_sets[0]
        )
        .agg(
            (F.grouping_id() * 2).cast("int").alias("level"),
            F.count("*").alias("copies"),
        )
        .groupBy("user_id")
        .agg(F.collect_list(cell).alias("cells"))
    )


def build_demographic_cube(inputs: Inputs) -> DataFrame:
    """Aggregate plays, listeners and listening seconds over a country, age decade and genre cube.

    ``level`` is a bitmask of rolled-up dimensions: 4 for country, 2 for age and 1 for genre. A cube
    with a distinct count would shuffle every play eight times. Instead, per-listener totals are
    joined to that listener's cube cells, so a plain row count gives the distinct listener count.
    """
    listener_totals = (
        tallies.compute_play_totals(inputs.plays, inputs.songs, [])
        .groupingSets(
            [["user_id", "track_genre"], ["user_id"]], "user_id", "track_genre"
        )
        .agg(
            F.grouping("track_genre").alias("all_genres"),
            F.sum("listen_count").alias("listen_count"),
            F.sum("seconds").alias("seconds"),
        )
    )
    unknown_user_cells = F.expr(
        """transform(array(0, 2, 4, 6), level -> struct(
            level AS level, string(NULL) AS user_country, int(NULL) AS age_decade, 1L AS copies))"""
    )
    return (
        listener_totals.join(
            with_join_hint(_build_demographic_cells(inputs.users)), "user_id", "left"
        )
        .select("*", F.inline(F.coalesce("cells", unknown_user_cells)))
        .withColumn("level", F.expr("level + all_genres"))
        .groupBy("level", "user_country", "age_decade", "track_genre")
        .agg(
            F.expr("sum(listen_count * copies) AS listen_count"),
            F.expr("count(*) AS unique_listeners"),
            F.expr("sum(seconds * copies) AS total_listening_seconds"),
        )
    )


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audience measures by country, age decade and genre, with all subtotals."""
    return build_demographic_cube(read_inputs(spark, data_dir))


def compute_audience_overlap(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return genre pairs with shared listeners and the Jaccard index of their audiences."""
    return compute_label_overlap(
        genre_plays(plays, songs), "user_id", "track_genre"
    ).selectExpr(
        "a AS genre_a",
        "b AS genre_b",
        "size_a AS listeners_a",
        "size_b AS listeners_b",
        "shared AS shared_listeners",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listeners shared by each pair of genres."""
    return compute_audience_overlap(*read_tables(spark, data_dir, "plays", "songs"))


def compute_audience_growth(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count new, returning and cumulative listeners per genre and day."""
    first_listen_date = F.min("date").over(Window.partitionBy("user_id", "track_genre"))
    running_total = F.sum("new_listeners").over(
        Window.partitionBy("track_genre").orderBy("date")
    )
    return (
        genre_plays(plays, songs)
        .distinct()
        .withColumn("is_new", F.col("date") == first_listen_date)
        .groupBy("date", "track_genre")
        .agg(
            F.expr("count_if(is_new) AS new_listeners"),
            F.expr("count_if(NOT is_new) AS returning_listeners"),
        )
        .withColumn("listeners_to_date", running_total)
    )


def genre_new_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's daily new and returning listener counts and its cumulative reach."""
    return compute_audience_growth(*read_tables(spark, data_dir, "plays", "songs"))
