"""Track and artist charts, track transitions and release families."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtally.functions.dates import week_start
from playtally.operators.cleaning import clean_plays
from playtally.operators.dimensions import get_track_artists
from playtally.operators.graphs import find_connected_components, page_rank
from playtally.operators.joins import join_dimensions
from playtally.operators.ranking import build_rank_order, rank_within_groups
from playtally.operators.sessions import transitions
from playtally.operators.sizing import with_join_hint, materialize_for_sizing
from playtally.sources.tables import read_table, read_tables
from playtally.storage.scratch import materialize


def build_weekly_chart(plays: DataFrame, limit: int = 100) -> DataFrame:
    """Return each week's most played tracks with their chart history up to that week."""
    counts = (
        clean_plays(plays)
        .groupBy(week_start("date").alias("week_start"), "track_id")
        .agg(F.count("*").alias("listen_count"))
    )
    order_by = build_rank_order("listen_count", "track_id")
    chart = rank_within_groups(counts, ["week_start"], order_by, "position", limit)
    track_window = Window.partitionBy("track_id").orderBy(F.unix_date("week_start"))
    return chart.select(
        "week_start",
        "position",
        "track_id",
        "listen_count",
        F.min("position")
        .over(track_window.rangeBetween(-7, -7))
        .alias("previous_position"),
        F.min("position").over(track_window).alias("peak_position"),
        F.count("*").over(track_window).alias("weeks_on_chart"),
    )


def song_chart_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 100 tracks with previous position, peak and weeks on the chart."""
    return build_weekly_chart(read_table(spark, data_dir, "plays"))


def build_artist_chart(
    plays: DataFrame, songs: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each day's most played artists. Collaborations count in full for each artist.

    Artists are ranked from daily track totals, so a track with many artists does not fan out its
    plays in the join. The expensive distinct listener count is computed only for charted artists.
    """
    valid_plays = clean_plays(plays).select("date", "user_id", "track_id")
    track_artists = get_track_artists(songs)
    counts = (
        valid_plays.groupBy("date", "track_id")
        .count()
        .join(with_join_hint(track_artists), "track_id")
        .groupBy("date", "artist")
        .agg(F.sum("count").alias("listen_count"))
    )
    order_by = build_rank_order("listen_count", "artist")
    # Small enough to broadcast: at most ``limit`` rows per day.
    chart = F.broadcast(
        materialize(
            rank_within_groups(counts, ["date"], order_by, "artist_rank", limit)
        )
    )
    top_artist_tracks = materialize_for_sizing(
        track_artists.join(chart, "artist", "left_semi")
    )
    return (
        join_dimensions(
            valid_plays, {"track_id": top_artist_tracks}, "inner", profile=plays
        )
        .join(chart, ["date", "artist"])
        .groupBy("date", "artist_rank", "artist", "listen_count")
        .agg(F.count_distinct("user_id").alias("unique_listeners"))
    )


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played artists per day."""
    return build_artist_chart(*read_tables(spark, data_dir, "plays", "songs"))


def rank_next_tracks(transition_counts: DataFrame, limit: int = 5) -> DataFrame:
    """Rank each track's most frequent successors, with their share of its outgoing transitions."""
    order_by = build_rank_order("transition_count", "next_track_id")
    top_transitions = rank_within_groups(
        transition_counts, ["track_id"], order_by, "next_rank", limit
    )
    # Aggregate to avoid skew: a window would send all successors of a popular track to one task.
    totals = transition_counts.groupBy("track_id").agg(
        F.sum("transition_count").alias("leaving")
    )
    return top_transitions.join(totals, "track_id").selectExpr(
        "track_id",
        "next_rank",
        "next_track_id",
        "transition_count",
        "transition_count / leaving AS share",
    )


def next_track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tracks most often played immediately after each track."""
    return rank_next_tracks(transitions(read_table(spark, data_dir, "plays")))


def compute_track_pagerank(
    transition_counts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for tracks, using transitions as weighted edges."""
    edges = transition_counts.selectExpr(
        "track_id AS source", "next_track_id AS target", "transition_count AS weight"
    )
    return page_rank(edges, iterations, damping).selectExpr(
        "node AS track_id",
        "score",
        "in_weight AS in_transitions",
        "out_weight AS out_transitions",
    )


def track_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tracks by their PageRank in the track transition graph."""
    return compute_track_pagerank(transitions(read_table(spark, data_dir, "plays")))


def _build_release_edges(songs: DataFrame) -> DataFrame:
    """Link each track to the lowest ID with the same artists and title, avoiding pairwise edges."""
    titles = (
        songs.selectExpr(
            "track_id",
            "lower(trim(artists)) AS artists",
            "lower(trim(track_name)) AS name",
        )
        .where("track_id IS NOT NULL AND artists != '' AND name != ''")
        .selectExpr(
            "track_id AS source", "concat(length(artists), ':', artists, name) AS title"
        )
    )
    duplicate_titles = (
        titles.groupBy("title")
        .agg(F.min("source").alias("target"), F.count("*").alias("listings"))
        .where("listings > 1")
    )
    return join_dimensions(titles, {"title": duplicate_titles}, "inner").select(
        "source", "target"
    )


def find_release_families(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Group tracks into families: connected components linked by matching artists and title."""
    components = find_connected_components(
        _build_release_edges(songs)
    ).withColumnRenamed("node", "track_id")
    members = (
        songs.select("track_id")
        .dropna()
        .distinct()
        .join(components, "track_id", "left")
        .selectExpr("track_id", "coalesce(root, track_id) AS family_id")
    )
    family_totals = (
        members.join(clean_plays(plays).groupBy("track_id").count(), "track_id", "left")
        .groupBy("family_id")
        .agg(
            F.count("*").alias("family_size"),
            F.expr("sum(nvl(count, 0)) AS family_plays"),
        )
    )
    linked_family_ids = components.selectExpr("root AS family_id")
    joined_df = join_dimensions(
        members, {"family_id": family_totals}, "inner", profile=linked_family_ids
    )
    return joined_df.select("track_id", "family_id", "family_size", "family_plays")


def song_release_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group re-released and renamed tracks by song, with each group's total play count."""
    return find_release_families(*read_tables(spark, data_dir, "plays", "songs"))
