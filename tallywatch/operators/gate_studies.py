"""Apply the magnitude gate to other groupings and windows to find missed outliers and tune it."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions import moments
from tallywatch.functions.dates import date_literal, day_of_week
from tallywatch.operators.changes import compare_changes
from tallywatch.operators.gate import (
    GATE_WIDTH,
    baseline_columns,
    repartition_by_shard,
    derive_gate,
    join_gates,
    might_pass_gate,
    find_group_outliers,
    passes_gate,
    shard_gates,
    compute_shard_moments,
)
from tallywatch.operators.series import drop_null_counters, window_start
from tallywatch.operators.sharding import SHARD
from tallywatch.schemas import ACTIVITY_KEY, COUNTER_KEY, SERIES_KEY


def masked_outliers(counters: DataFrame, width: int = GATE_WIDTH) -> DataFrame:
    """Return the days that pass their series' gate but not their activity's, with both z-scores."""
    sharded = repartition_by_shard(drop_null_counters(counters))
    counter = F.col("counter")
    series_outliers = find_group_outliers(
        sharded, [*SERIES_KEY, SHARD], width
    ).withColumnRenamed("gate", "own_gate")

    def z_score(gate_col: str) -> Column:
        return F.try_divide(
            moments.deviation_from_mean(F.col(gate_col), counter), f"{gate_col}.sd"
        )

    masked = join_gates(series_outliers, shard_gates(sharded, width=width)).filter(
        ~passes_gate(counter)
    )
    return masked.select(
        *COUNTER_KEY,
        "counter",
        z_score("own_gate").alias("series_z"),
        z_score("gate").alias("activity_z"),
    )


def weekday_outliers(counters: DataFrame, width: int = GATE_WIDTH) -> DataFrame:
    """Return the days that pass the gate computed for their series and day of week."""
    days = drop_null_counters(counters).repartition(*SERIES_KEY)
    days = days.withColumn("day_of_week", day_of_week("activity_date"))
    return find_group_outliers(days, [*SERIES_KEY, "day_of_week"], width).select(
        *COUNTER_KEY,
        "counter",
        "day_of_week",
        F.col("gate.n").alias("weekday_rows"),
        *baseline_columns("weekday"),
    )


def gate_backtest(
    counters: DataFrame, window_days: int = 30, width: int = GATE_WIDTH
) -> DataFrame:
    """Return the days that pass their activity's gate over a trailing window ending on that day.

    Window functions run over moments pre-aggregated by activity and date, not over raw counters.
    The join back spreads a skewed activity across dates, and adaptive execution splits skewed dates.
    """
    stored = drop_null_counters(counters)
    counter = F.col("counter")
    day_moments = F.col("day_moments")
    daily_stats = stored.groupBy(*ACTIVITY_KEY, "activity_date").agg(
        moments.aggregate_moments(counter).alias("day_moments"),
        F.min(counter).alias("lowest"),
        F.max(counter).alias("highest"),
    )
    date_window = Window.partitionBy(*ACTIVITY_KEY).orderBy(
        F.unix_date("activity_date")
    )

    def cumulative_moments(end: int) -> Column:
        return moments.sum_moments(
            day_moments, date_window.rangeBetween(Window.unboundedPreceding, end)
        )

    daily_stats = daily_stats.withColumns(
        {
            "gate": moments.combine_moments(
                cumulative_moments(0), cumulative_moments(-window_days - 1), sign=-1
            ),
            "overall": cumulative_moments(Window.unboundedFollowing),
        }
    )
    prefilters = [
        might_pass_gate(F.col(name), F.col("gate"), width)
        for name in ("lowest", "highest")
    ]
    gates = daily_stats.filter(F.greatest(*prefilters))
    for name in ("gate", "overall"):
        gates = derive_gate(gates, F.col(name), name, width)
    return (
        stored.join(gates, [*ACTIVITY_KEY, "activity_date"])
        .filter(passes_gate(counter))
        .select(
            *COUNTER_KEY,
            "counter",
            F.col("gate.n").alias("window_rows"),
            *baseline_columns("window"),
            passes_gate(counter, "overall").alias("passes_overall"),
        )
    )


def gate_sensitivity(
    counters: DataFrame, today: date, windows: Sequence[int], widths: Sequence[int]
) -> DataFrame:
    """Count the selected rows, and those above and below the gate, per activity, window and width."""

    def counter_in_window(window_days: int) -> Column:
        start = date_literal(window_start(window_days, today))
        return F.when(
            start.isNull() | (F.col("activity_date") >= start), F.col("counter")
        )

    def aggregate_counts(index: int, window_days: int, width: int) -> Column:
        counter = counter_in_window(window_days)
        limits = F.col("limits")[index]
        return F.struct(
            F.lit(window_days).alias("window_days"),
            F.lit(width).alias("multiplier"),
            F.count(counter).alias("rows_selected"),
            F.count_if(counter > limits["high"]).alias("high_rows"),
            F.count_if(counter < limits["low"]).alias("low_rows"),
        )

    sharded, windows, widths = (
        repartition_by_shard(drop_null_counters(counters)),
        sorted(set(windows)),
        sorted(set(widths)),
    )
    window_counters = {
        f"window_{index}": counter_in_window(days) for index, days in enumerate(windows)
    }
    param_grid = (
        compute_shard_moments(sharded, ACTIVITY_KEY, **window_counters)
        .select(
            *ACTIVITY_KEY,
            SHARD,
            F.posexplode(F.array(*window_counters)).alias("window_no", "gate"),
        )
        .withColumn("width", F.explode(F.lit(widths)))
    )
    # Collect the limits for all (window, width) pairs into one row so the join does not fan out.
    limits = F.sort_array(
        F.collect_list(F.struct("window_no", "width", "gate.low", "gate.high"))
    )
    gates = derive_gate(param_grid, F.col("gate"), width=F.col("width"))
    outcomes = [
        aggregate_counts(index, *pair)
        for index, pair in enumerate(product(windows, widths))
    ]
    return (
        join_gates(
            sharded, gates.groupBy(*ACTIVITY_KEY, SHARD).agg(limits.alias("limits"))
        )
        .groupBy(*ACTIVITY_KEY)
        .agg(F.array(*outcomes).alias("outcomes"))
        .select(*ACTIVITY_KEY, F.inline("outcomes"))
    )


def restated_gate_verdicts(
    counters: DataFrame, changes: DataFrame, width: int = GATE_WIDTH
) -> DataFrame:
    """Return the keys that start ('raised') or stop ('cleared') passing the gate after the changes."""
    compared = repartition_by_shard(compare_changes(counters, changes))
    old_counter = F.col("old_counter")
    new_counter = F.col("new_counter")
    gates = compute_shard_moments(
        compared, ACTIVITY_KEY, old_gate=old_counter, new_gate=new_counter
    )
    for name in ("old_gate", "new_gate"):
        gates = derive_gate(gates, F.col(name), name, width)
    passes_before = old_counter.isNotNull() & passes_gate(old_counter, "old_gate")
    passes_after = new_counter.isNotNull() & passes_gate(new_counter, "new_gate")
    return (
        join_gates(compared, gates)
        .filter(passes_before != passes_after)
        .select(
            *COUNTER_KEY,
            old_counter,
            new_counter,
            F.when(passes_after, "raised").otherwise("cleared").alias("verdict"),
        )
    )
