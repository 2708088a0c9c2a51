"""UTC date expressions for timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day_number(moment: Column | str) -> Column:
    """Return the number of days since 1970-01-01 in UTC."""
    return floor(unix_seconds(moment) / 86_400)


def utc_date(moment: Column | str) -> Column:
    return date_from_unix_date(utc_day_number(moment))


def utc_month(moment: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(moment), "month")
