"""Calendar fields and date arithmetic."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# Bounds of the supported date range (years 1 to 9999), in days since 1970-01-01.
MIN_EPOCH_DAY = (date.min - date(1970, 1, 1)).days
MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days


def date_literal(day: date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this is correct for every year from 1 to 9999."""
    return F.lit(day and day.isoformat()).cast("date")


def day_of_week(day: Column | str) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(day) + 1


CALENDAR_FIELDS = {
    "day_of_week": day_of_week,
    "day_of_month": F.dayofmonth,
    "month_of_year": F.month,
    "quarter_of_year": F.quarter,
    "calendar_year": F.year,
}


def calendar_map(fields: Sequence[str], day: Column | str = "activity_date") -> Column:
    """Return a map from each calendar field name to its value for ``day``."""
    values = F.array(*(CALENDAR_FIELDS[field](day) for field in fields))
    return F.map_from_arrays(F.lit(list(fields)), values)


def epoch_seconds(day: Column | str, time_zone: str = "UTC") -> Column:
    """Return the start of ``day`` in ``time_zone``, in seconds since the Unix epoch."""
    if time_zone == "UTC":
        return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
    midnight = [
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    ]
    return F.unix_seconds(F.make_timestamp_ltz(*midnight, F.lit(time_zone)))


def days_between_inclusive(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return (F.datediff(end, start) + 1).cast("bigint")
