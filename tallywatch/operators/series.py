"""Filter, profile and gap-fill the time series in a counter table."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywatch.functions.dates import date_literal, days_between_inclusive
from tallywatch.schemas import ACTIVITY_KEY, COUNTER_KEY, SERIES_KEY


def as_counters(
    df: DataFrame, activity_col: str, scenario_col: str, date_col: str, counter_col: str
) -> DataFrame:
    """Map a DataFrame with one integer per series and day to the counter table schema."""
    return df.select(activity_col, scenario_col, date_col, counter_col).toDF(
        *COUNTER_KEY, "counter"
    )


def drop_null_counters(counters: DataFrame) -> DataFrame:
    """Drop rows with a null counter. Every analysis treats a null counter as a missing row."""
    return counters.filter(F.col("counter").isNotNull())


def filter_activity(counters: DataFrame, activity_id: int | None) -> DataFrame:
    """Filter to one activity, or return all rows if ``activity_id`` is ``None``."""
    return (
        counters
        if activity_id is None
        else counters.filter(F.col("activity_id") == activity_id)
    )


def window_start(window_days: int, today: date | None = None) -> date | None:
    """Return the date ``window_days`` before ``today``, or ``None`` for 0 (full history)."""
    if isinstance(window_days, bool) or not isinstance(window_days, int):
        raise ValueError(
            f"The window must be a whole number of days, not {window_days!r}"
        )
    try:
        return (
            (today or date.today()) - timedelta(days=window_days)
            if window_days
            else None
        )
    except OverflowError as error:
        raise ValueError(
            f"A window of {window_days} days leaves the calendar"
        ) from error


def filter_recent_days(
    counters: DataFrame, window_days: int, today: date | None = None
) -> DataFrame:
    """Keep rows dated ``window_days`` before ``today`` or later. A window of 0 keeps all rows.

    There is no upper bound, and a negative window moves the lower bound into the future.
    """
    start_date = window_start(window_days, today)
    return (
        counters.filter(F.col("activity_date") >= date_literal(start_date))
        if start_date
        else counters
    )


def date_range_predicate(df: DataFrame) -> Column:
    """Eagerly compute the date range of ``df`` and return it as a filter predicate.

    Unlike a join, it is pushed down to the scan, enabling data skipping on date-sorted tables.
    """
    min_date, max_date = df.agg(F.min("activity_date"), F.max("activity_date")).first()
    return F.col("activity_date").between(
        date_literal(min_date), date_literal(max_date)
    )


def date_ordered_window(keys: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("activity_date")


def compute_daily_totals(counters: DataFrame) -> DataFrame:
    """Sum counters across scenarios for each activity and date."""
    grouped = drop_null_counters(counters).groupBy(*ACTIVITY_KEY, "activity_date")
    return grouped.agg(F.sum("counter").alias("counter"))


def series_profile(counters: DataFrame) -> DataFrame:
    """Compute each series' size, date range and counter range, treating missing days as 0."""
    stats_df = (
        drop_null_counters(counters)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("stored_days"),
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
            F.min("counter").alias("stored_min"),
            F.max("counter").alias("stored_max"),
            F.sum("counter").alias("counter_total"),
        )
    )
    span_days = days_between_inclusive("first_date", "last_date")
    missing_days = span_days - F.col("stored_days")
    fill_value = F.when(missing_days > 0, 0)
    return stats_df.select(
        *SERIES_KEY,
        "stored_days",
        "first_date",
        "last_date",
        span_days.alias("span_days"),
        missing_days.alias("missing_days"),
        F.least("stored_min", fill_value).alias("counter_min"),
        F.greatest("stored_max", fill_value).alias("counter_max"),
        "counter_total",
    )


def fill_gaps(counters: DataFrame) -> DataFrame:
    """Zero-fill missing days within each series' date range and add a 1-based ``day_no``."""
    with_next_date = drop_null_counters(counters).select(
        *COUNTER_KEY,
        "counter",
        F.lead("activity_date").over(date_ordered_window()).alias("next_date"),
        F.first("activity_date").over(date_ordered_window()).alias("first_date"),
    )
    day_no = F.datediff("activity_date", "first_date") + 1
    return fill_to_next_date(with_next_date).select(
        *COUNTER_KEY, "counter", "is_filled", day_no.alias("day_no")
    )


def fill_to_next_date(df: DataFrame) -> DataFrame:
    """Add a zero row, marked ``is_filled``, for every day between a row and its ``next_date``."""
    gap_days = F.zeroifnull(F.datediff("next_date", "activity_date") - 1)
    is_filled = F.col("days_after") > 0
    return (
        df.withColumn("days_after", F.explode(F.sequence(F.lit(0), gap_days, F.lit(1))))
        .withColumns(
            {
                "activity_date": F.date_add("activity_date", "days_after"),
                "counter": F.when(is_filled, 0).otherwise(F.col("counter")),
                "is_filled": is_filled,
            }
        )
        .drop("days_after", "next_date")
    )


def build_day_spans(counters: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return a compact gap-filled series: one row per stored day and one per gap of any length.

    A span runs from ``activity_date`` to ``end_date``. Gaps have counter 0 and ``is_filled`` set.
    """
    is_filled = F.col("is_filled")
    has_gap_after = F.datediff("next_date", "activity_date") > 1
    fill_flags = F.when(has_gap_after, F.lit([False, True])).otherwise(F.lit([False]))
    return (
        drop_null_counters(counters)
        .withColumn(
            "next_date", F.lead("activity_date").over(date_ordered_window(keys))
        )
        .withColumn("is_filled", F.explode(fill_flags))
        .withColumns(
            {
                "activity_date": F.date_add("activity_date", is_filled.cast("int")),
                "end_date": F.when(is_filled, F.date_sub("next_date", 1)).otherwise(
                    F.col("activity_date")
                ),
                "counter": F.when(is_filled, 0).otherwise(F.col("counter")),
            }
        )
        .drop("next_date")
    )


def date_spine(ranges_df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each row into one per ``activity_date``, ``start_col`` to ``end_col`` inclusive."""
    day_numbers = F.sequence(F.unix_date(start_col), F.unix_date(end_col), F.lit(1))
    return (
        ranges_df.withColumn("day_number", F.explode(day_numbers))
        .withColumn("activity_date", F.date_from_unix_date("day_number"))
        .drop("day_number")
    )


def missing_dates(counters: DataFrame) -> DataFrame:
    """Return absent or null days between each series' first and last non-null counter."""
    non_null_date = F.when(F.col("counter").isNotNull(), F.col("activity_date"))
    series_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_next_date = counters.select(
        *COUNTER_KEY,
        "counter",
        F.lead("activity_date").over(date_ordered_window()).alias("next_date"),
        F.min(non_null_date).over(series_window).alias("first_date"),
        F.max(non_null_date).over(series_window).alias("last_date"),
    )
    activity_date = F.col("activity_date")
    has_null_row = F.col("counter").isNull()
    in_range_df = with_next_date.filter(
        (activity_date >= F.col("first_date")) & (activity_date < F.col("last_date"))
    )
    return (
        fill_to_next_date(in_range_df)
        .filter(F.col("is_filled") | has_null_row)
        .select(*COUNTER_KEY, has_null_row.alias("has_null_row"))
    )
