"""Compute an outlier-robust baseline by sigma clipping: apply the gate until convergence.

Clipping runs on a histogram with one row per activity and distinct counter, and can take dozens of
iterations. A histogram within the size limit runs all iterations in a single task. A larger one is
clipped with distributed Spark operations, one iteration at a time, until it converges or fits
within the limit.
"""

import itertools
import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions import moments
from tallywatch.operators.gate import (
    GATE_WIDTH,
    baseline_columns,
    derive_gate,
    passes_gate,
)
from tallywatch.operators.packing import apply_kernel
from tallywatch.operators.series import drop_null_counters
from tallywatch.operators.sharding import broadcast_or_sharded_join
from tallywatch.schemas import ACTIVITY_KEY
from tallywatch.sources.scratch import materialize_and_clean_up, materialize

MAX_VALUES_PER_TASK = 250_000
RESULT_SCHEMA = (
    "rounds int, kept_rows bigint, clipped_mean double, clipped_sd double, "
    "kept_min int, kept_max int"
)


def clipped_activity_stats(
    counters: DataFrame,
    width: int = GATE_WIDTH,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return sigma-clipped counter statistics per activity, with the number of ``rounds`` run."""
    return materialize_and_clean_up(
        lambda: _clip_until_converged(counters, width, max_values_per_task),
        "clipped-stats",
    )


def _clip_until_converged(
    counters: DataFrame, width: int, max_values_per_task: int
) -> DataFrame:
    histogram = materialize(
        drop_null_counters(counters).groupBy(*ACTIVITY_KEY, "counter").count(),
        "histogram",
    )
    row_counts = histogram.groupBy(*ACTIVITY_KEY).agg(
        F.sum("count").alias("stored_rows")
    )
    results = []
    for rounds in itertools.count():
        oversized_stats = _aggregate_histogram(histogram, width).filter(
            F.col("values") > max_values_per_task
        )
        oversized_stats = materialize(oversized_stats, "large-histograms")
        if oversized_stats.isEmpty():
            results.append(_clip_in_task(histogram, width, rounds))
            break
        has_outliers = passes_gate(F.col("kept_min")) | passes_gate(F.col("kept_max"))
        joined_bins = broadcast_or_sharded_join(
            histogram, oversized_stats, ACTIVITY_KEY, by="counter", how="left"
        )
        results.append(
            _clip_in_task(joined_bins.filter(F.col("gate").isNull()), width, rounds)
        )
        results.append(_format_result(oversized_stats.filter(~has_outliers), rounds))
        remaining_bins = joined_bins.filter(
            has_outliers & ~passes_gate(F.col("counter"))
        ).select(*histogram.columns)
        histogram = materialize(remaining_bins, "histogram")

    return (
        reduce(DataFrame.unionByName, results)
        .join(row_counts, ACTIVITY_KEY)
        .select(
            *ACTIVITY_KEY,
            "rounds",
            "kept_rows",
            (F.col("stored_rows") - F.col("kept_rows")).alias("removed_rows"),
            "clipped_mean",
            "clipped_sd",
            "kept_min",
            "kept_max",
        )
    )


def _aggregate_histogram(histogram: DataFrame, width: int) -> DataFrame:
    activity_stats = histogram.groupBy(*ACTIVITY_KEY).agg(
        F.count("*").alias("values"),
        moments.aggregate_moments(F.col("counter"), copies=F.col("count")).alias(
            "gate"
        ),
        F.min("counter").alias("kept_min"),
        F.max("counter").alias("kept_max"),
    )
    return derive_gate(activity_stats, F.col("gate"), width=width)


def _format_result(converged_stats: DataFrame, rounds: int) -> DataFrame:
    return converged_stats.select(
        *ACTIVITY_KEY,
        F.lit(rounds).alias("rounds"),
        F.col("gate.n").alias("kept_rows"),
        *baseline_columns("clipped"),
        "kept_min",
        "kept_max",
    )


def _clip_in_task(histogram: DataFrame, width: int, completed_rounds: int) -> DataFrame:
    def sigma_clip(values, counts):
        # Prefix sums over arbitrary-precision Python ints give exact moments for any value range.
        moment_terms = counts[:, None] * values.astype(object)[:, None] ** [0, 1, 2]
        prefix_sums = np.insert(moment_terms.cumsum(axis=0), 0, 0, axis=0)
        start, stop = 0, len(values)
        for rounds in itertools.count(completed_rounds):
            n, total, sum_squares = prefix_sums[stop] - prefix_sums[start]
            scaled_variance = n * sum_squares - total**2
            scaled_margin = math.isqrt(width**2 * scaled_variance)
            low = -((scaled_margin - total) // n)
            high = (total + scaled_margin) // n
            if low <= values[start] and values[stop - 1] <= high:
                return (
                    rounds,
                    n,
                    total / n,
                    math.sqrt(scaled_variance) / n,
                    values[start],
                    values[stop - 1],
                )
            start, stop = start + values[start:stop].searchsorted([low, high + 1])

    bins = F.sort_array(F.collect_list(F.struct("counter", "count")))
    packed = histogram.groupBy(*ACTIVITY_KEY).agg(bins.alias("bins"))
    kernel_args = [F.col("bins.counter").cast("array<bigint>"), F.col("bins.count")]
    return apply_kernel(
        packed, sigma_clip, kernel_args, RESULT_SCHEMA, consumes=["bins"]
    )
