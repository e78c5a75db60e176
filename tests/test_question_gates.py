"""Tests that counters are joined for gate computation only to queries whose detector has a gate."""

import pytest

from tallywatch.operators import questions
from tallywatch.operators.requests import ALL_HISTORY, FOREST, KMEANS
from tests.support.building import day, create_table_df


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0])
def test_gates_are_computed_only_for_forest_queries(
    spark, monkeypatch, max_broadcast_rows
):
    queries_df = spark.createDataFrame(
        [(1, FOREST, 7, ALL_HISTORY), (2, KMEANS, 7, ALL_HISTORY)],
        "request_id bigint, model_type string, activity_id bigint, from_day int",
    )
    counters_df = create_table_df(
        spark, "daily_activities", [(7, "a", day(n), n) for n in range(30)]
    )
    row_counts_by_model = {}
    original_shard_gates = questions.shard_gates

    def spy_shard_gates(selections, *args):
        row_counts_by_model.update(selections.groupBy("model_type").count().collect())
        return original_shard_gates(selections, *args)

    monkeypatch.setattr(questions, "shard_gates", spy_shard_gates)
    questions.run_queries(
        queries_df, counters_df, max_broadcast_rows=max_broadcast_rows
    )
    assert row_counts_by_model == {FOREST: 30}
