"""Numeric and calendar features for daily counters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.dates import CALENDAR_FIELDS, epoch_seconds
from tallywatch.operators.series import fill_gaps
from tallywatch.schemas import COUNTER_KEY, SERIES_KEY

LOOKBACK_DAYS = 7


def with_change_ratio(
    days: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compare each counter with its trailing mean.

    Adds ``trailing_days`` and ``trailing_sum``, their quotient ``trailing_mean``, and
    ``change_ratio``, the counter divided by that mean. Division by zero yields 0. The window frame
    is a date range rather than a row count, so missing days count as 0 with or without gap filling.
    """
    series_window = Window.partitionBy(*keys).orderBy(F.unix_date("activity_date"))
    days_since_start = F.datediff(
        "activity_date", F.first("activity_date").over(series_window)
    )
    trailing_sum = F.sum("counter").over(series_window.rangeBetween(-lookback_days, -1))
    trailing_mean = _safe_divide(F.col("trailing_sum"), F.col("trailing_days"))
    return days.withColumns(
        {
            "trailing_days": F.least(days_since_start, F.lit(lookback_days)),
            "trailing_sum": F.coalesce(trailing_sum, F.lit(0)),
        }
    ).withColumns(
        {
            "trailing_mean": trailing_mean,
            "change_ratio": _safe_divide(F.col("counter"), trailing_mean),
        }
    )


def recompute_change_ratios(days: Column, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Recompute change ratios for the tail of a packed series as if it had no earlier history.

    Only the first ``lookback_days`` entries can depend on truncated days, so the rest are reused.
    """
    leading_days = F.slice(days, 1, lookback_days)

    def recompute_ratio(day: Column) -> Column:
        def days_since(other: Column) -> Column:
            return F.datediff(day["activity_date"], other["activity_date"])

        preceding_days = F.filter(
            leading_days, lambda other: days_since(other).between(1, lookback_days)
        )
        trailing_sum = F.aggregate(
            preceding_days["counter"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        trailing_mean = _safe_divide(
            trailing_sum, F.least(days_since(days[0]), F.lit(lookback_days))
        )
        return day.withField(
            "change_ratio", _safe_divide(day["counter"], trailing_mean)
        )

    return F.concat(
        F.transform(leading_days, recompute_ratio),
        F.slice(days, lookback_days + 1, F.size(days)),
    )


def min_max_scaled(value: Column, low: Column, high: Column) -> Column:
    """Scale a value so that ``low`` maps to 0 and ``high`` to 1. Return 0 if they are equal."""
    low = low.cast("double")
    return F.when(high == low, 0.0).otherwise((value - low) / (high - low))


def forest_features(
    counters: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Fill gaps, add the change ratio, and min-max scale both features within each series."""
    series_window = Window.partitionBy(*SERIES_KEY)

    def scale_column(name: str) -> Column:
        return min_max_scaled(
            F.col(name),
            F.min(name).over(series_window),
            F.max(name).over(series_window),
        )

    return with_change_ratio(fill_gaps(counters), SERIES_KEY, lookback_days).select(
        *COUNTER_KEY,
        "counter",
        "is_filled",
        "trailing_mean",
        "change_ratio",
        scale_column("counter").alias("scaled_counter"),
        scale_column("change_ratio").alias("scaled_ratio"),
    )


def calendar_features(counters: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``date_epoch`` (the date's midnight in epoch seconds) and the five calendar fields."""
    calendar_columns = {
        name: extract("activity_date") for name, extract in CALENDAR_FIELDS.items()
    }
    return counters.withColumns(
        {"date_epoch": epoch_seconds("activity_date", time_zone), **calendar_columns}
    )


def _safe_divide(dividend: Column, divisor: Column) -> Column:
    # Adding 0.0 normalizes the -0.0 from dividing a zero counter by a negative trailing mean.
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0)) + 0.0
