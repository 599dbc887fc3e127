"""The six daily KPI tables.

Two aggregations feed all six: totals per listener give the four genre measures and the genre
chart, and totals per song give the song chart. ``by`` lists extra grouping columns, such as
``source_no``, so that a single query plan handles any number of sources or deliveries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.keys import item_key
from playtally.operators.joins import union_all
from playtally.operators.ranking import build_rank_order, rank_within_groups
from playtally.operators.sizing import fits_one_task

# Number of entries in each daily chart.
TOP_GENRES_PER_DAY = 5
TOP_SONGS_PER_GENRE = 3

# The wide table that holds all four genre measures, and its measure columns.
MEASURES_TABLE = "daily_genre_measures"
MEASURES = (
    "listen_count",
    "unique_listeners",
    "total_listening_seconds",
    "avg_listening_time_per_user",
)


@dataclass(frozen=True)
class Kpi:
    """Definition of a KPI table, including its measure, store key and rank columns.

    ``details`` is the DDL for the columns that follow ``date`` and ``track_genre``.
    """

    name: str
    details: str
    value: str
    key: str = "genre_date_key"
    rank: str | None = None

    @property
    def export_schema(self) -> str:
        return f"date date, track_genre string, {self.details}, {self.key} string"

    def tagged(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("metric_type", F.lit(self.name))

    def keyed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.key, item_key(self.key))

    def preference(self) -> list[Column]:
        """Return the sort order for deduplicating by key, e.g. a track charting under two names."""
        return [F.asc(self.rank)] if self.rank else []


GENRE_LISTEN_COUNT = Kpi(
    "genre_listen_count",
    "listen_count bigint, rank int",
    value="listen_count",
    rank="rank",
)
TOP_GENRES = Kpi(
    "top_genres",
    "listen_count bigint, rank int, metric_type string",
    value="listen_count",
    key="date_rank_key",
    rank="rank",
)
UNIQUE_LISTENERS = Kpi(
    "unique_listeners",
    "unique_listeners bigint, metric_type string",
    value="unique_listeners",
)
TOTAL_LISTENING_TIME = Kpi(
    "total_listening_time",
    "total_listening_seconds double, metric_type string",
    value="total_listening_seconds",
)
AVG_LISTENING_TIME = Kpi(
    "avg_listening_time",
    "avg_listening_time_per_user double, metric_type string",
    value="avg_listening_time_per_user",
)
TOP_SONGS = Kpi(
    "top_songs",
    "track_id string, track_name string, song_listen_count bigint, song_rank int, "
    "metric_type string",
    value="song_listen_count",
    key="genre_date_song_key",
    rank="song_rank",
)

UNRANKED_KPIS = (UNIQUE_LISTENERS, TOTAL_LISTENING_TIME, AVG_LISTENING_TIME)
KPIS = (GENRE_LISTEN_COUNT, TOP_GENRES, *UNRANKED_KPIS, TOP_SONGS)

KpiTables = Mapping[Kpi, DataFrame]


def compute_genre_measures(
    listener_totals: DataFrame, grain: Sequence[str] = ("date",)
) -> DataFrame:
    """Compute the four measures per ``grain`` and genre from one row per group and listener.

    A listener whose plays all have unparseable durations is counted but excluded from the mean.
    """
    return listener_totals.groupBy(*grain, "track_genre").agg(
        F.sum("listen_count").alias("listen_count"),
        F.count("*").alias("unique_listeners"),
        F.sum("seconds").alias("total_listening_seconds"),
        F.avg("seconds").alias("avg_listening_time_per_user"),
    )


def measures_of_processed(processed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily genre measures from the processed table (see ``compute_genre_measures``).

    The per-listener mean equals total seconds divided by the number of listeners with a non-null
    duration. For large tables, play counts and seconds are therefore aggregated per genre, and the
    listener rows are shuffled without them.
    """
    plays = processed.withColumnRenamed("listen_date", "date")
    group_cols = [*by, "date", "track_genre"]
    aggs = F.count("*").alias("listen_count"), F.sum("duration_seconds").alias(
        "seconds"
    )
    if fits_one_task(processed):
        return compute_genre_measures(
            plays.groupBy(*group_cols, "user_id").agg(*aggs), [*by, "date"]
        )
    genre_totals = plays.groupBy(*group_cols).agg(*aggs)
    has_duration = F.bool_or(F.isnotnull("duration_seconds")).alias("has_sum")
    listeners = plays.groupBy(*group_cols, "user_id").agg(has_duration)
    combined = genre_totals.unionByName(listeners, allowMissingColumns=True)
    return combined.groupBy(*group_cols).agg(
        F.sum("listen_count").alias("listen_count"),
        F.count("has_sum").alias("unique_listeners"),
        F.sum("seconds").alias("total_listening_seconds"),
        F.try_divide(F.sum("seconds"), F.count_if("has_sum")).alias(
            "avg_listening_time_per_user"
        ),
    )


def count_song_plays(processed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        processed.withColumnRenamed("listen_date", "date")
        .groupBy(*by, "date", "track_genre", "track_id", "track_name")
        .agg(F.count("*").alias("song_listen_count"))
    )


def rank_genres(
    counts: DataFrame, by: Sequence[str] = (), limit: int | None = None
) -> DataFrame:
    """Rank each day's genres by ``listen_count``. A null genre is ranked like any other."""
    group_cols = [*by, "date"]
    genre_counts = counts.select(*group_cols, "track_genre", "listen_count")
    return rank_within_groups(
        genre_counts,
        group_cols,
        build_rank_order("listen_count", "track_genre"),
        "rank",
        limit,
    )


def build_genre_chart(
    counts: DataFrame, by: Sequence[str] = (), limit: int = TOP_GENRES_PER_DAY
) -> DataFrame:
    return TOP_GENRES.tagged(rank_genres(counts, by, limit))


def song_chart(
    song_totals: DataFrame, by: Sequence[str] = (), limit: int = TOP_SONGS_PER_GENRE
) -> DataFrame:
    order = build_rank_order("song_listen_count", "track_id", "track_name")
    group_cols = [*by, "date", "track_genre"]
    return TOP_SONGS.tagged(
        rank_within_groups(song_totals, group_cols, order, "song_rank", limit)
    )


def build_measure_table(
    kpi: Kpi, measures: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return kpi.tagged(measures.select(*by, "date", "track_genre", kpi.value))


def build_kpi_tables(
    measures: DataFrame, top_songs: DataFrame, by: Sequence[str] = ()
) -> KpiTables:
    """Build all six KPI tables from the daily genre measures and the song chart."""
    return {
        GENRE_LISTEN_COUNT: rank_genres(measures, by),
        TOP_GENRES: build_genre_chart(measures, by),
        **{kpi: build_measure_table(kpi, measures, by) for kpi in UNRANKED_KPIS},
        TOP_SONGS: top_songs,
    }


def union_kpi_tables(keyed_tables: KpiTables, by: Sequence[str] = ()) -> DataFrame:
    """Union keyed KPI tables into a common schema, filling missing columns with nulls."""

    def align_schema(kpi: Kpi, df: DataFrame) -> DataFrame:
        track_exprs = [
            name if name in df.columns else f"string(NULL) AS {name}"
            for name in ("track_id", "track_name")
        ]
        return df.selectExpr(
            *by,
            f"'{kpi.name}' AS kpi",
            "date",
            "track_genre",
            *track_exprs,
            f"double({kpi.value}) AS value",
            f"int({kpi.rank or 'NULL'}) AS rank",
            f"{kpi.key} AS item_key",
        )

    return union_all(align_schema(kpi, df) for kpi, df in keyed_tables.items())
