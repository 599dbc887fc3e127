"""UTC date arithmetic, computed on epoch values to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.expr(f"floor(unix_seconds({timestamp_col}) / {bucket_seconds})")


def utc_date(timestamp_col: str) -> Column:
    return F.date_from_unix_date(
        time_bucket(timestamp_col, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp_col: str) -> Column:
    return F.pmod(time_bucket(timestamp_col, SECONDS_PER_HOUR), 24).cast("int")


def format_utc_timestamp(timestamp_col: str) -> Column:
    """Format the timestamp as an ISO string in UTC."""
    micros = f"unix_micros({timestamp_col})"
    return F.expr(
        f"string(timestampadd(MICROSECOND, {micros}, timestamp_ntz'1970-01-01'))"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def week_start(date_col: Column | str) -> Column:
    """Truncate the date to the Monday of its week."""
    return F.trunc(date_col, "week")


def explode_periods(date_col: Column | str, *periods: str) -> Column:
    """Generate a ``(period, period_start)`` row per given period: ``week``, ``month`` or ``all``."""

    def get_start_date(period: str) -> Column:
        return (
            F.lit(None).cast("date") if period == "all" else F.trunc(date_col, period)
        )

    structs = [
        F.struct(F.lit(p).alias("period"), get_start_date(p).alias("period_start"))
        for p in periods
    ]
    return F.inline(F.array(*structs))
