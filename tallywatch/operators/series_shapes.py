"""Cluster series by weekly seasonality to detect anomalous series rather than anomalous days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.dates import days_between_inclusive
from tallywatch.operators.global_kmeans import fit_global_kmeans, nearest_center
from tallywatch.operators.kmeans import DEFAULTS, KMeansParams, size_threshold
from tallywatch.operators.packing import random_seed
from tallywatch.operators.series import drop_null_counters
from tallywatch.schemas import SERIES_KEY
from tallywatch.sources.scratch import materialize

WEEKDAY_INDEXES = range(7)
MIN_SPAN_DAYS = 28


def compute_weekly_profiles(
    counters: DataFrame, min_span_days: int = MIN_SPAN_DAYS
) -> DataFrame:
    """Compute each series' seven weekday means, Monday first, normalized to sum to 1.

    Missing days count as 0. A series is excluded if it spans fewer than ``min_span_days``, has a
    negative weekday mean, or has no positive one.
    """
    weekday = F.weekday("activity_date")
    first_date = F.min("activity_date")
    last_date = F.max("activity_date")

    def weekday_mean(day: int) -> Column:
        occurrences = (
            F.floor(
                (
                    F.datediff(last_date, first_date)
                    - F.pmod(day - F.weekday(first_date), 7)
                )
                / 7
            )
            + 1
        )
        total = F.sum(F.when(weekday == day, F.col("counter")).otherwise(0))
        return F.try_divide(total, occurrences)

    grouped = drop_null_counters(counters).groupBy(*SERIES_KEY)
    means_df = grouped.agg(
        days_between_inclusive(first_date, last_date).alias("span_days"),
        F.array(*map(weekday_mean, WEEKDAY_INDEXES)).alias("means"),
    )
    has_valid_means = (F.array_min("means") >= 0) & (F.array_max("means") > 0)
    week_total = sum(F.col("means")[day] for day in WEEKDAY_INDEXES)
    return means_df.filter(
        (F.col("span_days") >= min_span_days) & has_valid_means
    ).select(
        *SERIES_KEY,
        F.transform("means", lambda mean: mean / week_total).alias("profile")
    )


def series_shape_clusters(
    counters: DataFrame, params: KMeansParams = DEFAULTS
) -> DataFrame:
    """Cluster all weekly profiles with one global k-means model and flag rare clusters."""
    profiles = materialize(compute_weekly_profiles(counters), "weekly-profiles")
    points = profiles.select("profile", random_seed(SERIES_KEY, params.seed)).toDF(
        "point", "ticket"
    )
    centers, sizes = fit_global_kmeans(
        points, params.max_clusters, params.max_iterations
    )

    cluster_sizes = F.lit(sizes.tolist()).cast("array<bigint>")
    size = cluster_sizes[F.col("cluster_id")]
    threshold = size_threshold(cluster_sizes, params)
    return profiles.withColumn(
        "cluster_id", nearest_center("profile", centers)
    ).withColumns(
        {"cluster_size": size, "size_threshold": threshold, "is_rare": size < threshold}
    )
