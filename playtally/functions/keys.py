"""Composite keys for storing KPI rows as key-value items."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each key column and the columns it concatenates, in order. Dates are formatted as yyyy-MM-dd.
KEY_SEPARATOR = "#"
KEY_PARTS = {
    "genre_date_key": ("track_genre", "date"),
    "genre_date_song_key": ("track_genre", "date", "track_id"),
    "date_rank_key": ("date", "rank"),
}


def item_key(name: str) -> Column:
    """Build the named composite key. Null if any part is null, as the row cannot be looked up."""
    return F.expr(
        f" || '{KEY_SEPARATOR}' || ".join(f"string({part})" for part in KEY_PARTS[name])
    )
