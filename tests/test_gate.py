"""Tests that the magnitude gate's bounds and the results derived from them are exact at any scale."""

import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywatch.functions import moments
from tallywatch.operators.clipping import clipped_activity_stats
from tallywatch.operators.gate import derive_gate, magnitude_gate, might_pass_gate
from tallywatch.plans.gate_sql import CLIPPED_ACTIVITY_STATS_SQL
from tallywatch.sources.tables import read_counters
from tests.support.building import create_counter_df, day, build_series_rows
from tests.support.comparing import assert_same_rows, collect_records, run_sql

COUNTER_STRATEGY = (
    st.integers(-(2**31), 2**31 - 1)
    | st.integers(-5, 5)
    | st.integers(2**31 - 5, 2**31 - 1)
)
FREQUENCY_STRATEGY = st.integers(1, 9) | st.integers(1, 10**12)
HISTOGRAM_STRATEGY = st.lists(
    st.tuples(COUNTER_STRATEGY, FREQUENCY_STRATEGY), min_size=1, max_size=5
)
# If the common value is width**2 times as frequent, the rare value lies exactly on the bound.
BOUNDARY_HISTOGRAM_STRATEGY = st.builds(
    lambda common, rare, frequency, width: [
        (common, frequency * width**2),
        (rare, frequency),
    ],
    *(COUNTER_STRATEGY, COUNTER_STRATEGY, FREQUENCY_STRATEGY, st.integers(1, 4)),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(HISTOGRAM_STRATEGY | BOUNDARY_HISTOGRAM_STRATEGY, min_size=40, max_size=40)
)
def test_bounds_match_exact_arithmetic(spark, histograms):
    power_sums = [
        tuple(
            sum(frequency * value**power for value, frequency in bins)
            for power in range(3)
        )
        for bins in histograms
    ]
    rows = [
        ((n, Decimal(s), Decimal(q)), width)
        for n, s, q in power_sums
        for width in range(1, 5)
    ]
    df = spark.createDataFrame(rows, f"moments {moments.SCHEMA}, width int")
    moments_col = F.col("moments")
    width = F.col("width")
    boundary_checks = [
        might_pass_gate(F.expr(x), moments_col, width)
        for x in ("gate.low - 1", "gate.high + 1")
    ]
    gates_df = derive_gate(df, moments_col, width=width).withColumn(
        "is_kept", F.least(*boundary_checks)
    )
    for row in collect_records(gates_df):
        assert row["is_kept"]
        n, total, sum_squares = map(int, row["moments"].values())
        scaled_variance = n * sum_squares - total**2
        gate = row["gate"]
        scaled_margin = math.isqrt(row["width"] ** 2 * scaled_variance)
        assert (gate["low"], gate["high"]) == (
            -((scaled_margin - total) // n),
            (total + scaled_margin) // n,
        )
        assert gate["sd"] == pytest.approx(
            math.sqrt(scaled_variance) / n, rel=1e-12, abs=0
        )


def test_gate_aggregates_across_scenarios_and_ignores_gap_filled_days(spark):
    web_rows = build_series_rows([10, 12, None, 11, None, None, 13, 9, 60, 10])
    (row,) = collect_records(
        magnitude_gate(
            create_counter_df(
                spark, web_rows + build_series_rows([5] * 3, scenario="app")
            )
        )
    )
    assert (row["activity_date"], row["direction"], row["activity_mean"]) == (
        day(8),
        "high",
        14,
    )
    assert row["activity_sd"] == pytest.approx(15.588457)


@pytest.mark.parametrize("width", [0, 2.5])
def test_rejects_invalid_width(spark, width):
    with pytest.raises(ValueError):
        magnitude_gate(create_counter_df(spark, build_series_rows([1])), width)


@pytest.mark.parametrize("max_values_per_task", [0, 3])
def test_distributed_clipping_matches_reference_sql(
    spark, hostile_dir, max_values_per_task
):
    counters = read_counters(spark, hostile_dir)
    clipped_df = clipped_activity_stats(
        counters, max_values_per_task=max_values_per_task
    )
    assert_same_rows(clipped_df, run_sql(CLIPPED_ACTIVITY_STATS_SQL, hostile_dir))
