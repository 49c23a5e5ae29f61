"""Calendar parts of a timestamp in UTC, independent of the session time zone.

All arithmetic runs on microseconds since the epoch, so a job gives the same
days and hours whatever ``spark.sql.session.timeZone`` is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_unix_day(ts: Column) -> Column:
    """Whole days since 1970-01-01 UTC."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(utc_unix_day(ts))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0..23 in UTC."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_iso_weekday(ts: Column) -> Column:
    """ISO weekday in UTC: 1 is Monday, 7 is Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_unix_day(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def floor_to(ts: Column, step_micros: int) -> Column:
    """``ts`` rounded down to a multiple of ``step_micros`` counted from the epoch."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step_micros)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
