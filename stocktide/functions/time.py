"""Time arithmetic on epoch offsets, so that no result depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR = 3_600
DAY = 24 * HOUR


def timestamp_literal(epoch_second: int | None) -> Column:
    """Return a constant timestamp, so that filters on it can be pushed down to the scan."""
    return F.timestamp_seconds(F.lit(epoch_second).cast("long"))


def floor_time(time: Column | str, seconds: Column | int) -> Column:
    """Floor ``time`` to an epoch-aligned window of ``seconds``. Also correct before 1970."""
    epoch = F.unix_seconds(time)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def subtract_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Subtract exactly ``seconds`` from ``time``, regardless of daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(time) - F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, with both truncated to whole epoch seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def local_day(time: Column | str, utc_offset_hours: int) -> Column:
    """Return the number of days since 1970-01-01 at the given UTC offset."""
    return F.floor((F.unix_seconds(time) + utc_offset_hours * HOUR) / DAY).cast("int")


def local_date(time: Column | str, utc_offset_hours: int) -> Column:
    """Return the calendar date at the given UTC offset."""
    return F.date_from_unix_date(local_day(time, utc_offset_hours))


def local_hour(time: Column | str, utc_offset_hours: int) -> Column:
    """Return the hour of the day (0 to 23) at the given UTC offset."""
    return F.pmod(
        F.floor(F.unix_seconds(time) / HOUR) + utc_offset_hours, F.lit(24)
    ).cast("int")


def local_week_start(time: Column | str, utc_offset_hours: int) -> Column:
    """Return the Monday that starts the calendar week of ``time`` at the given UTC offset."""
    date = local_date(time, utc_offset_hours)
    return F.date_sub(date, F.weekday(date))
