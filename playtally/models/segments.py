"""Segment listeners by their genre distribution with k-means."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.models.clustering import with_clusters
from playtally.operators.enrichment import genre_plays
from playtally.operators.values import distinct_values
from playtally.sources.tables import read_tables
from playtally.storage.parquet import empty_table
from playtally.storage.scratch import materialize


def _build_taste_vectors(play_counts: DataFrame, genres: list[str]) -> DataFrame:
    """Return each listener's total ``genre_plays`` and ``taste``, a vector of shares per genre."""
    counts_by_genre = F.map_from_entries(
        F.collect_list(F.struct("track_genre", "count"))
    )
    taste_vector = F.transform(
        F.lit(genres),
        lambda genre: F.nvl(F.try_element_at("by_genre", genre), F.lit(0))
        / F.col("genre_plays"),
    )
    return (
        play_counts.groupBy("user_id")
        .agg(F.sum("count").alias("genre_plays"), counts_by_genre.alias("by_genre"))
        .select("user_id", "genre_plays", taste_vector.alias("taste"))
    )


def assign_taste_segments(
    plays: DataFrame, songs: DataFrame, num_segments: int = 8
) -> DataFrame:
    """Return each listener's ``segment`` and their taste vector's ``distance`` to its centroid."""
    play_counts = materialize(
        genre_plays(plays, songs).groupBy("user_id", "track_genre").count()
    )
    genres = distinct_values(play_counts, "track_genre")
    if not genres:
        schema = "user_id bigint, genre_plays bigint, segment int, distance double"
        return empty_table(plays.sparkSession, schema)
    taste_vectors = materialize(_build_taste_vectors(play_counts, genres))
    taste_vectors = taste_vectors.withColumn(
        "features", array_to_vector(F.col("taste"))
    )
    assignments = with_clusters(taste_vectors, "segment", num_segments)
    # Recompute the centroids, because the model's lag one iteration behind its assignments.
    centroid = vector_to_array(Summarizer.mean(F.col("features")))
    centroids = assignments.groupBy("segment").agg(centroid.alias("mean"))
    squared_diffs = (
        "zip_with(taste, mean, (own, usual) -> (own - usual) * (own - usual))"
    )
    # The centroids are safe to broadcast: there is only one row per segment.
    return assignments.join(F.broadcast(centroids), "segment").selectExpr(
        "user_id",
        "genre_plays",
        "segment",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )


def listener_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into eight segments by their genre distribution."""
    return assign_taste_segments(*read_tables(spark, data_dir, "plays", "songs"))
