"""Tests that counters are joined without a sort when there are too many queries to broadcast."""

import re

from tallywatch.operators import questions
from tallywatch.operators.requests import ALL_HISTORY, FOREST
from tests.support.building import day, create_table_df
from tests.support.comparing import get_physical_plan


def test_non_broadcast_join_does_not_sort_counters(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    queries_df = spark.createDataFrame(
        [(1, FOREST, 7, ALL_HISTORY)],
        "request_id bigint, model_type string, activity_id bigint, from_day int",
    )
    rows = [(7, scenario, day(n), n) for scenario in ("a", None) for n in range(30)]
    joined_dfs = []
    original_shard_gates = questions.shard_gates

    def spy_shard_gates(selections, *args):
        joined_dfs.append(selections)
        return original_shard_gates(selections, *args)

    monkeypatch.setattr(questions, "shard_gates", spy_shard_gates)
    counters_df = create_table_df(spark, "daily_activities", rows)
    questions.run_queries(queries_df, counters_df, max_broadcast_rows=0)
    assert not re.search(
        r"\) Sort\b.*\nInput .*\bcounter#", get_physical_plan(joined_dfs[0])
    )
    assert joined_dfs[0].count() == 60
