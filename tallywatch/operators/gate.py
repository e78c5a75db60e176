"""Magnitude gate: flag counters more than ``width`` standard deviations from their group's mean.

A ``gate`` is a struct of the group's moments, ``mean``, population standard deviation ``sd``, and
the inclusive bounds ``low`` and ``high`` of the normal range. The bounds are computed exactly,
once per group. Each row then needs only two integer comparisons, and a counter exactly on the
threshold is never flagged because of a rounding error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallywatch.functions import moments
from tallywatch.functions.arrays import as_generated_column
from tallywatch.operators.series import date_spine, build_day_spans, drop_null_counters
from tallywatch.operators.sharding import SHARD, with_shard
from tallywatch.schemas import ACTIVITY_KEY, COUNTER_KEY, SERIES_KEY

GATE_WIDTH = 2

# With mean = _pivot + _rest / _n and _spread = sum((value - _pivot)^2), all terms are integers
# that fit in 38 digits for trillions of 32-bit values. Floating point only estimates the offset
# from the pivot to each bound; the exact test then corrects the estimate if it overshoots.
_IS_OUTSIDE_GATE_SQL = """({0} * ({0} * _n - 2 * _rest) - _width * _width * _spread) * _n
    + (1 + _width * _width) * _rest * _rest > 0"""
_GATE_INTERMEDIATE_EXPRS = {
    "_n": "nullif(_group.n, 0)",
    "_pivot": "_group.total div _n",
    "_rest": "_group.total % _n",
    "_spread": "_group.squares - _pivot * (_group.total + _rest)",
    "_sd": "sqrt((_spread - abs(_rest) + double(abs(_rest) * (_n - abs(_rest))) / _n) / _n)",
    "_down": "CAST(bigint(rint(double(_rest) / _n - _width * _sd)) AS decimal(20))",
    "_up": "CAST(bigint(rint(double(_rest) / _n + _width * _sd)) AS decimal(20))",
    "_low": f"_pivot + bigint(_down) + int({_IS_OUTSIDE_GATE_SQL.format('_down')})",
    "_high": f"_pivot + bigint(_up) - int({_IS_OUTSIDE_GATE_SQL.format('_up')})",
}
_GATE_STRUCT_SQL = "struct(_group.*, double(_group.total) / _n AS mean, _sd AS sd, _low AS low, _high AS high)"


def derive_gate(
    groups: DataFrame,
    group_moments: Column,
    output_col: str = "gate",
    width: int | Column = GATE_WIDTH,
) -> DataFrame:
    """Add a gate from ``group_moments``, at an integer ``width`` of standard deviations from the mean."""
    if not isinstance(width, Column) and not (isinstance(width, int) and width >= 1):
        raise ValueError(
            f"The gate's width must be a positive whole number, not {width!r}"
        )
    inputs = {"_group": group_moments, "_width": F.lit(width)}
    return (
        groups.withColumns(inputs)
        .selectExpr(
            "*",
            *(f"{expr} AS {alias}" for alias, expr in _GATE_INTERMEDIATE_EXPRS.items()),
        )
        .withColumn(output_col, as_generated_column(F.expr(_GATE_STRUCT_SQL)))
        .drop(*inputs, *_GATE_INTERMEDIATE_EXPRS)
    )


def passes_gate(counter: Column, gate_col: str = "gate") -> Column:
    """Return whether the counter is strictly below or above the gate's bounds."""
    return (counter < F.col(f"{gate_col}.low")) | (counter > F.col(f"{gate_col}.high"))


def might_pass_gate(
    counter: Column, group_moments: Column, width: int | Column = GATE_WIDTH
) -> Column:
    """Return a cheap prefilter for ``passes_gate``, based on moments, with no false negatives."""
    n, total, squares = (
        group_moments[field].cast("double") for field in moments.FIELDS
    )
    # The tolerance is much larger than the rounding error in these sums of squares.
    return ((counter * n - total) / width) ** 2 + total**2 >= n * squares * (1 - 1e-9)


def deviation_direction(counter: Column) -> Column:
    """Return 'high' or 'low' for a counter that passes the gate, otherwise null."""
    return F.when(counter > F.col("gate.high"), "high").when(
        counter < F.col("gate.low"), "low"
    )


def baseline_columns(prefix: str) -> list[Column]:
    """Return the gate's mean and standard deviation as ``<prefix>_mean`` and ``<prefix>_sd``."""
    return [
        F.col(f"gate.{field}").alias(f"{prefix}_{field}") for field in ("mean", "sd")
    ]


def compute_activity_gates(counters: DataFrame, width: int = GATE_WIDTH) -> DataFrame:
    """Return one row per activity with the gate computed from its stored counters."""
    activities = drop_null_counters(counters).groupBy(*ACTIVITY_KEY)
    activity_moments = activities.agg(
        moments.aggregate_moments(F.col("counter")).alias("gate")
    )
    return derive_gate(activity_moments, F.col("gate"), width=width)


def repartition_by_shard(df: DataFrame) -> DataFrame:
    """Repartition by activity and shard to reduce skew while keeping each series in one partition."""
    return with_shard(df.filter(F.isnotnull("activity_id"))).repartition(
        *ACTIVITY_KEY, SHARD
    )


def keyed_moments(df: DataFrame, value: Column) -> Column:
    """Aggregate the moments of ``value`` over a series or shard, ignoring rows with null keys."""
    keyed_value = F.when(F.isnotnull("scenario") & F.isnotnull("activity_date"), value)
    is_int = df.select(value).schema[0].dataType == IntegerType()
    return (
        moments.aggregate_int_moments(keyed_value)
        if is_int
        else moments.aggregate_moments(keyed_value)
    )


def compute_shard_moments(
    sharded: DataFrame, pool: Sequence[str], **values: Column
) -> DataFrame:
    """Compute the moments of ``values`` grouped by ``pool``, repeated for each shard in the group."""
    # Reference the full key so column pruning leaves this branch with the same columns as the
    # other side of the later join. Spark can then reuse one scan and shuffle for both.
    aggregates = [
        keyed_moments(sharded, value).alias(name) for name, value in values.items()
    ]
    partial_moments = sharded.groupBy(*pool, SHARD).agg(*aggregates)
    pool_window = Window.partitionBy(*pool)
    return partial_moments.withColumns(
        {name: moments.sum_moments(F.col(name), pool_window) for name in values}
    )


def shard_gates(
    sharded: DataFrame, pool: Sequence[str] = ACTIVITY_KEY, width: int = GATE_WIDTH
) -> DataFrame:
    """Compute the gate of the counters grouped by ``pool``, repeated for each shard in the group."""
    shard_moments = compute_shard_moments(sharded, pool, gate=F.col("counter"))
    return derive_gate(shard_moments, F.col("gate"), width=width)


def join_gates(
    sharded: DataFrame, gates: DataFrame, pool: Sequence[str] = ACTIVITY_KEY
) -> DataFrame:
    """Join rows to their gates (at most one per series), using a shuffle hash join to avoid a sort."""
    return sharded.join(gates.hint("shuffle_hash"), [*pool, SHARD])


def with_activity_gate(counters: DataFrame, width: int = GATE_WIDTH) -> DataFrame:
    """Add the shard and the activity's gate to each stored counter."""
    sharded = repartition_by_shard(drop_null_counters(counters))
    return join_gates(sharded, shard_gates(sharded, width=width))


def find_group_outliers(
    days: DataFrame, keys: Sequence[str], width: int = GATE_WIDTH
) -> DataFrame:
    """Return the days that pass their own group's gate, for groups with at most one row per date.

    Group size is bounded by the date range, so days and moments are aggregated in a single shuffle.
    """
    groups = days.groupBy(*keys).agg(
        moments.aggregate_moments(F.col("counter")).alias("moments"),
        F.collect_list(F.struct("activity_date", "counter")).alias("days"),
    )
    gated = derive_gate(groups, F.col("moments"), width=width)
    return gated.select(*keys, "gate", F.inline("days")).filter(
        passes_gate(F.col("counter"))
    )


def activity_stats(counters: DataFrame) -> DataFrame:
    """Return the count, mean and standard deviation of stored counters per activity, across scenarios."""
    series = (
        drop_null_counters(counters)
        .groupBy(*SERIES_KEY)
        .agg(moments.aggregate_moments(F.col("counter")).alias("part"))
    )
    activities = series.groupBy(*ACTIVITY_KEY).agg(
        moments.sum_moments(F.col("part")).alias("moments"),
        F.count("*").alias("series_count"),
    )
    return derive_gate(activities, F.col("moments")).select(
        *ACTIVITY_KEY,
        F.col("gate.n").alias("stored_rows"),
        "series_count",
        *baseline_columns("activity"),
    )


def find_deviating_spans(counters: DataFrame, width: int = GATE_WIDTH) -> DataFrame:
    """Return the stored days and gap spans that pass their activity's gate, with their ``direction``."""
    counter = F.col("counter")
    # If 0 is within the bounds, no gap can pass, so in-range days can be dropped before the sort.
    candidates = with_activity_gate(counters, width).filter(
        passes_gate(counter) | passes_gate(F.lit(0))
    )
    spans = build_day_spans(candidates, [*SERIES_KEY, SHARD])
    return spans.filter(passes_gate(counter)).withColumn(
        "direction", deviation_direction(counter)
    )


def magnitude_gate(counters: DataFrame, width: int = GATE_WIDTH) -> DataFrame:
    """Return every day, stored or missing, whose counter passes its activity's gate."""
    days = date_spine(
        find_deviating_spans(counters, width), "activity_date", "end_date"
    )
    return days.select(
        *COUNTER_KEY, "counter", "is_filled", *baseline_columns("activity"), "direction"
    )
