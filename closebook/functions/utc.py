"""Conversions between timestamps and UTC dates, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_SECONDS_PER_DAY = 86_400
_MICROS_PER_SECOND = 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at 00:00 UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as `month_start`."""
    return F.trunc(day, "month").alias("month_start")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a fixed-width UTC string, such as 2026-01-09 00:05:07.120000+00."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    micros = F.pmod(F.unix_micros(timestamp), F.lit(_MICROS_PER_SECOND)).cast("string")
    return F.concat(
        timestamp_ntz.cast("string"), F.lit("."), F.lpad(micros, 6, "0"), F.lit("+00")
    )


def from_micros(micros: int) -> datetime:
    """Convert a collected `unix_micros` value to a UTC datetime.

    Collecting a timestamp column directly would lose its time zone.
    """
    return EPOCH + timedelta(microseconds=micros)


def end_of_day(day: date) -> datetime:
    """Return the last microsecond of the given date as a UTC datetime."""
    return datetime.combine(day, time.max, UTC)
