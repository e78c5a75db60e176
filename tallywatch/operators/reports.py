"""Format detected anomalies as report lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.dates import CALENDAR_FIELDS, epoch_seconds
from tallywatch.schemas import SERIES_KEY

# Callers depend on these line formats and the separator.
FOREST_LINE_FORMAT = "activityId=%d, scenario=%s, date=%s, counter=%d, score=%.6f"
KMEANS_LINE_FORMAT = (
    "counter=%d, activityId=%d, scenario=%s, date=%d, "
    "dayOfWeek=%d, dayOfMonth=%d, monthOfYear=%d, quarterOfYear=%d, year=%d"
)
LINE_SEPARATOR = "<br>"


def forest_line(day: Column) -> Column:
    """Format an isolation forest anomaly in the row's series as a report line."""
    date_text = day["activity_date"].cast("string")
    return F.format_string(
        FOREST_LINE_FORMAT, *SERIES_KEY, date_text, day["counter"], day["score"]
    )


def kmeans_line(day: Column) -> Column:
    """Format a k-means anomaly in the row's series as a report line."""
    extractors = [epoch_seconds, *CALENDAR_FIELDS.values()]
    calendar_cols = [extract(day["activity_date"]) for extract in extractors]
    return F.format_string(
        KMEANS_LINE_FORMAT, day["counter"], *SERIES_KEY, *calendar_cols
    )


def format_series_lines(
    findings: DataFrame, formatter: Callable[[Column], Column]
) -> DataFrame:
    """Return each series with its anomalies formatted as ``lines`` in date order."""
    return findings.select(
        *SERIES_KEY, F.transform("anomalies", formatter).alias("lines")
    )


def build_report_bodies(lines_df: DataFrame) -> DataFrame:
    """Return each series' anomaly count and its lines joined into a single ``body``."""
    return lines_df.select(
        *SERIES_KEY,
        F.size("lines").cast("bigint").alias("anomaly_count"),
        F.array_join("lines", LINE_SEPARATOR).alias("body"),
    )
