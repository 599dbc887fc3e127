"""Enrich plays with user and song attributes."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.functions.parsing import with_pushdown_barrier
from playtally.operators.cleaning import clean_plays
from playtally.operators.dimensions import (
    song_duration_seconds,
    get_track_genres,
    zero_if_no_duration,
)
from playtally.operators.joins import VERSION_COLUMNS, join_dimensions
from playtally.operators.values import distinct_values
from playtally.schemas import (
    PLAY_FIELDS,
    RAW_PLAY_FIELDS,
    SONG_FIELDS,
    USER_FIELDS,
    to_ddl,
)
from playtally.sources.tables import Inputs

DIMENSION_ATTRIBUTES = [
    name for name in (*USER_FIELDS, *SONG_FIELDS) if name not in PLAY_FIELDS
]
# The columns of the processed table that most readers need.
SUMMARY_COLUMNS = (
    "listen_date",
    "source_no",
    "user_id",
    "track_id",
    "listen_time",
    "user_country",
    "track_name",
    "track_genre",
    "duration_seconds",
)


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def assign_export_versions(
    inputs: Inputs, delivery_dates: Sequence[date], export_dates: Sequence[date] = ()
) -> Inputs:
    """Filter plays to the given deliveries and tag each with its user and song export versions.

    The user and song tables hold multiple exports, identified by ``export_date``. ``users_export``
    and ``songs_export`` are set to the latest export on or before the play's delivery date, or null
    if there is none. Pass ``export_dates``, if known, to avoid a scan of the exports.
    """
    plays = inputs.plays.where(F.col("delivery_date").isin(*delivery_dates))
    exports = []
    for version_col, dimension in zip(VERSION_COLUMNS, (inputs.users, inputs.songs)):
        dates = export_dates or distinct_values(dimension, "export_date")
        versions = {
            day: max((d for d in dates if d <= day), default=None)
            for day in delivery_dates
        }
        version_map = F.map_from_arrays(
            *(_to_date_array(days) for days in (versions.keys(), versions.values()))
        )
        plays = plays.withColumn(version_col, version_map[F.col("delivery_date")])
        used_exports = dimension.where(
            F.col("export_date").isin(*set(versions.values()) - {None})
        )
        exports.append(used_exports.withColumnRenamed("export_date", version_col))
    return Inputs(plays, *exports)


def with_partition_column(inputs: Inputs, column: str, value: str | int) -> Inputs:
    """Add a constant ``column`` to the plays for clustering and partitioning.

    Spark drops a plain literal from a sort order and then re-sorts all rows on write, so the value
    is wrapped in a pushdown barrier.
    """
    return inputs.with_plays(
        inputs.plays.withColumn(column, with_pushdown_barrier(F.lit(value)))
    )


def _to_date_array(dates: Iterable[date | None]) -> Column:
    return F.lit(list(dates)).cast("array<date>")


def _get_dimensions_by_join_key(inputs: Inputs) -> dict[str, DataFrame]:
    users, songs = (
        df.select(*fields, *(name for name in VERSION_COLUMNS if name in df.columns))
        for df, fields in ((inputs.users, USER_FIELDS), (inputs.songs, SONG_FIELDS))
    )
    return {
        "user_id": users,
        "track_id": songs.withColumn("duration_seconds", song_duration_seconds()),
    }


def _is_parquet(df: DataFrame) -> bool:
    files = df.inputFiles()
    return bool(files) and all(file.endswith(".parquet") for file in files)


def get_processed_schema(*extra_cols: str) -> StructType:
    """Return the output schema of ``processed_rows`` for plays that also have ``extra_cols``."""
    column_types = RAW_PLAY_FIELDS | dict.fromkeys(VERSION_COLUMNS, "date")
    fields = {
        **{name: column_types[name] for name in (*extra_cols, "track_id")},
        **PLAY_FIELDS,
        **USER_FIELDS,
        **SONG_FIELDS,
        "processing_date": "date",
        "duration_seconds": "double",
        "listen_date": "date",
    }
    return StructType.fromDDL(to_ddl(fields))


def processed_rows(
    inputs: Inputs,
    run_date: date | None = None,
    arrange_by: Sequence[str] = ("listen_date",),
    read_once: bool = True,
) -> DataFrame:
    """Build the processed table, clustered for a write partitioned by ``arrange_by``.

    Clean plays are left-joined to users and songs, so an unmatched id yields nulls and a duplicate
    key fans out the play. Extra play columns, such as ``source_no``, come first. Sorting by track
    lets Parquet compress the twenty track attributes efficiently. ``read_once`` is unnecessary for
    cached plays, and for Parquet input, where the key columns can be read on their own.
    """
    extra_cols = [
        name for name in inputs.plays.columns if name not in (*PLAY_FIELDS, "date")
    ]
    plays = clean_plays(inputs.plays).withColumnRenamed("date", "listen_date")
    read_once = read_once and not _is_parquet(inputs.plays)
    profile = None if read_once else inputs.plays
    enriched = join_dimensions(
        plays,
        _get_dimensions_by_join_key(inputs),
        "left",
        profile,
        arrange_by,
        read_once,
    )
    return enriched.select(
        *extra_cols,
        "track_id",
        "user_id",
        "listen_time",
        *DIMENSION_ATTRIBUTES,
        F.lit(run_date or utc_today()).alias("processing_date"),
        zero_if_no_duration(F.col("duration_seconds")).alias("duration_seconds"),
        "listen_date",
    ).sortWithinPartitions(*arrange_by, "track_id")


def get_matched_plays(inputs: Inputs) -> DataFrame:
    """Inner-join uncleaned plays to users and songs, keeping all their attributes."""
    plays = inputs.plays.select(*PLAY_FIELDS)
    matched = join_dimensions(
        plays, _get_dimensions_by_join_key(inputs), "inner", profile=inputs.plays
    )
    return matched.select(*PLAY_FIELDS, *DIMENSION_ATTRIBUTES, "duration_seconds")


def genre_plays(
    plays: DataFrame,
    songs: DataFrame,
    by: Sequence[str] = (),
    keep_unknown: bool = False,
) -> DataFrame:
    """Return ``by``, date, user and genre, with one row per clean play and distinct track genre.

    With ``keep_unknown``, unmatched tracks and listings without a genre are kept with a null genre.
    """
    facts = clean_plays(plays).select(*by, "date", "user_id", "track_id")
    if keep_unknown:
        genres = songs.select("track_id", "track_genre").distinct()
        how = "left"
    else:
        genres, how = get_track_genres(songs), "inner"
    return join_dimensions(facts, {"track_id": genres}, how, profile=plays).drop(
        "track_id"
    )
