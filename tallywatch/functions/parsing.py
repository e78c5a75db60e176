"""Strict string parsers that return null for malformed input that Spark's casts would accept."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SCENARIO_LENGTH = 255
# Anchor with ``\z`` because ``$`` would accept a trailing newline.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``; null if malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict YYYY-MM-DD format, in year 1 or later."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_scenario(text: Column) -> Column:
    """Return the text unchanged, or null if it exceeds the scenario column's maximum length."""
    return F.when(F.length(text) <= MAX_SCENARIO_LENGTH, text)


def first_failure_reason(**conditions: Column) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
