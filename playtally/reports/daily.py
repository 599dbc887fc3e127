"""Daily genre KPIs across all sources, computed directly from the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators import kpis, tallies
from playtally.operators.cleaning import clean_plays
from playtally.operators.dimensions import deduplicate_songs
from playtally.operators.enrichment import get_matched_plays
from playtally.sources.tables import read_inputs, read_table, read_tables


def genre_listen_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts per genre and day, with the genre's daily rank and store key."""
    totals = tallies.genre_totals(read_inputs(spark, data_dir))
    return kpis.GENRE_LISTEN_COUNT.keyed(kpis.rank_genres(totals))


def top_genres(
    spark: SparkSession, data_dir: str, limit: int = kpis.TOP_GENRES_PER_DAY
) -> DataFrame:
    """Return the most played genres per day, keyed by day and rank."""
    totals = tallies.genre_totals(read_inputs(spark, data_dir))
    return kpis.TOP_GENRES.keyed(kpis.build_genre_chart(totals, limit=limit))


def top_songs(
    spark: SparkSession, data_dir: str, limit: int = kpis.TOP_SONGS_PER_GENRE
) -> DataFrame:
    """Return the most played songs per genre and day, keyed by genre, day and track."""
    totals = tallies.song_totals(read_inputs(spark, data_dir))
    return kpis.TOP_SONGS.keyed(kpis.song_chart(totals, limit=limit))


def unique_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct listener count per genre and day, with its store key."""
    totals = tallies.compute_play_totals(
        *read_tables(spark, data_dir, "plays", "songs"), ["date"]
    )
    return _build_keyed_measure(
        kpis.UNIQUE_LISTENERS, kpis.compute_genre_measures(totals)
    )


def total_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total listening time in seconds per genre and day, with its store key."""
    totals = tallies.genre_totals(read_inputs(spark, data_dir))
    return _build_keyed_measure(kpis.TOTAL_LISTENING_TIME, totals)


def avg_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean listening time in seconds per listener, by genre and day, with its store key."""
    totals = tallies.listener_totals(read_inputs(spark, data_dir))
    return _build_keyed_measure(
        kpis.AVG_LISTENING_TIME, kpis.compute_genre_measures(totals)
    )


def _build_keyed_measure(kpi: kpis.Kpi, measures: DataFrame) -> DataFrame:
    return kpi.keyed(kpis.build_measure_table(kpi, measures))


def genre_listen_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres per source and day, to compare sources without writing any output."""
    group_cols = ["source_no"]
    return kpis.rank_genres(
        tallies.genre_totals(read_inputs(spark, data_dir), group_cols), group_cols
    )


def daily_genre_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plays, listeners, and total and mean listening time per genre and day in one pass."""
    return kpis.compute_genre_measures(
        tallies.listener_totals(read_inputs(spark, data_dir))
    )


def daily_genre_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four daily genre measures per source, plus a rollup with a null ``source_no``."""
    grain = ["date", "source_no"]
    totals = tallies.listener_totals(read_inputs(spark, data_dir), grain)
    overall_df = kpis.compute_genre_measures(tallies.merge_listener_totals(totals))
    rollup_df = kpis.compute_genre_measures(totals, grain).unionByName(
        overall_df, allowMissingColumns=True
    )
    return rollup_df.select("date", "track_genre", "source_no", *kpis.MEASURES)


def kpis_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four daily genre measures, counting each play once via its first catalog entry."""
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    catalog = deduplicate_songs(
        songs.select("id", "track_id", "track_genre", "duration_ms")
    )
    return kpis.compute_genre_measures(
        tallies.compute_play_totals(plays, catalog, ["date"])
    )


def store_overwrite_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays lost per genre and day when sources overwrite the same store keys."""
    totals = tallies.genre_totals(read_inputs(spark, data_dir), ["source_no"])
    return (
        totals.dropna(subset="track_genre")
        .groupBy("date", "track_genre")
        .agg(
            F.count("*").alias("source_count"),
            F.max("source_no").alias("stored_source"),
            F.max_by("listen_count", "source_no").alias("stored_count"),
            F.sum("listen_count").alias("true_count"),
        )
        .withColumn("lost_count", F.expr("true_count - stored_count"))
    )


def clean_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid plays from all sources with their UTC timestamp and date, before any joins."""
    return clean_plays(read_table(spark, data_dir, "plays"))


def explore_joined_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw plays from all sources that match a user and a song, with all attributes."""
    return get_matched_plays(read_inputs(spark, data_dir))
