"""Parse and validate delivered plays. A valid play has a user, a track and a parseable time."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from playtally.functions.dates import utc_date
from playtally.functions.parsing import with_pushdown_barrier, parse_iso_timestamp
from playtally.schemas import PLAY_FIELDS

log = logging.getLogger(__name__)

# A day's KPIs are first published this many days later.
MAX_ON_TIME_DELAY_DAYS = 1


def parse_plays(plays: DataFrame) -> DataFrame:
    """Parse ``listen_time`` (null if malformed) and add its UTC ``date``, keeping all rows.

    Parsing is skipped if the column is already a timestamp.
    """
    if not isinstance(plays.schema["listen_time"].dataType, TimestampType):
        plays = plays.withColumn(
            "listen_time", with_pushdown_barrier(parse_iso_timestamp("listen_time"))
        )
    return plays.withColumn("date", utc_date("listen_time"))


def is_valid_play() -> Column:
    """Return whether a row from ``parse_plays`` is valid. Unknown or duplicate ids are allowed."""
    return F.expr(
        "user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL"
    )


def clean_plays(plays: DataFrame) -> DataFrame:
    """Parse plays and drop invalid rows. Duplicates are kept."""
    return parse_plays(plays).where(is_valid_play())


def log_null_counts(source: str, null_counts: Sequence[int]) -> None:
    """Log a warning for each required column with nulls. Counts are in ``PLAY_FIELDS`` order."""
    for name, count in zip(PLAY_FIELDS, null_counts):
        if count:
            log.warning("%s: %d nulls in %s", source, count, name)


def get_rejected_plays(plays: DataFrame) -> DataFrame:
    """Return the raw plays that ``clean_plays`` drops, with the first rejection ``reason``."""
    reason = (
        F.when(F.col("user_id").isNull(), "null_user_id")
        .when(F.col("track_id").isNull(), "null_track_id")
        .when(F.col("listen_time").isNull(), "null_listen_time")
        .when(parse_iso_timestamp("listen_time").isNull(), "invalid_listen_time")
    )
    return plays.withColumn("reason", reason).dropna(subset="reason")


def delay_days() -> Column:
    """Return a clean play's delivery delay in days; negative if the player's clock was ahead."""
    return F.datediff("delivery_date", "date")


def is_on_time() -> Column:
    """Return whether a clean play arrived in time for the first publication of its day's KPIs."""
    return delay_days() <= MAX_ON_TIME_DELAY_DAYS


def load_order() -> Column:
    """Return a numeric sort key that orders rows by ``delivery_date``, then ``source_no``."""
    return F.shiftleft(F.unix_date("delivery_date").cast("bigint"), 32) + F.col(
        "source_no"
    )
