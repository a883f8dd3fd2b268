"""Helpers for UTC dates, months and run times. All are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

from leadledger.functions.text import ColumnOrName

RUN_HOUR = 13
DAY_SECONDS = 86_400
DAY_MICROS = DAY_SECONDS * 1_000_000


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def daily_run_time(run_date: date) -> datetime:
    """Return the scheduled run time for the given date."""
    return datetime.combine(run_date, time(RUN_HOUR), UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return lit(as_utc(dt))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def midnight_epoch_seconds(date_col: ColumnOrName) -> Column:
    """Return midnight UTC on the given date, in epoch seconds."""
    return unix_date(date_col).cast("long") * DAY_SECONDS


def daily_run_timestamp(date_col: ColumnOrName) -> Column:
    """Return the scheduled run timestamp for each value of a date column."""
    return timestamp_seconds(midnight_epoch_seconds(date_col) + RUN_HOUR * 3600)


def next_run_day(timestamp: ColumnOrName) -> Column:
    """Return the date of the first daily run at or after the timestamp."""
    run_to_day_end_micros = DAY_MICROS - RUN_HOUR * 3600 * 1_000_000 - 1
    return utc_day(timestamp_micros(unix_micros(timestamp) + run_to_day_end_micros))
