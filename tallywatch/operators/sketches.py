"""Approximate aggregates using mergeable sketches of bounded size per activity or date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.series import drop_null_counters
from tallywatch.schemas import ACTIVITY_KEY, SERIES_KEY

# The relative rank error of the quantiles is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14


def approx_counter_quantiles(
    counters: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Count each activity's counters and estimate their percentiles, as columns such as ``p95``."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("counter", fractions, QUANTILE_ACCURACY)
    percentile_cols = [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        drop_null_counters(counters)
        .groupBy(*ACTIVITY_KEY)
        .agg(F.count("*").alias("stored_rows"), *percentile_cols)
    )


def approx_active_series(counters: DataFrame, window_days: int = 30) -> DataFrame:
    """Count rows and estimate distinct series and activities in each date's trailing window.

    Sketches are built once per date and then merged into every window that contains that date.
    """
    daily_sketches = (
        drop_null_counters(counters)
        .groupBy("activity_date")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64(*SERIES_KEY), HLL_PRECISION).alias("series"),
            F.hll_sketch_agg("activity_id", HLL_PRECISION).alias("activities"),
        )
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days)))
        )
        .groupBy(F.date_add("activity_date", "age").alias("activity_date"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("rows").alias("window_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("series")).alias("active_series"),
            F.hll_sketch_estimate(F.hll_union_agg("activities")).alias(
                "active_activities"
            ),
        )
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )
