"""Tests that moments of 32-bit counters stay exact without a per-row decimal cast."""

from tallywatch.operators.gate import shard_gates
from tallywatch.operators.sharding import with_shard
from tests.support.building import day, create_table_df
from tests.support.comparing import get_physical_plan


def test_extreme_counters_sum_exactly_with_integer_arithmetic(spark):
    values = [-(2**31)] * 5 + [2**31 - 1] * 7 + [0, -1, 46_341]
    rows = [(1, "a", day(n), value) for n, value in enumerate([*values, None])]
    counters = with_shard(create_table_df(spark, "daily_activities", rows))
    bigint_counters = counters.withColumn("counter", counters.counter.cast("bigint"))
    gate = shard_gates(counters).first().gate
    assert (gate.n, gate.total, gate.squares) == (
        15,
        sum(values),
        sum(v * v for v in values),
    )
    assert gate == shard_gates(bigint_counters).first().gate
    assert "END as decimal" not in get_physical_plan(shard_gates(counters))
