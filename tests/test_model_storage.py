"""Tests for model storage. Forests are far larger than their input, so no job may shuffle them."""

from datetime import date, datetime

import numpy as np
import pytest

from tallywatch.kernels import forest as kernel
from tallywatch.plans import forest as jobs
from tallywatch.plans import streams
from tallywatch.sources.clustered import read_clustered, write_clustered
from tallywatch.streaming.live_table import LiveTable
from tests.support.building import build_series_rows, write_tables
from tests.support.comparing import get_physical_plan


@pytest.fixture
def tables(tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    counters = build_series_rows(range(100, 140), start=date(2024, 5, 1))
    event_time = datetime(2024, 7, 1)
    increments = [(1, 1, "web", event_time, event_time, 5)]
    return write_tables(
        tmp_path, daily_activities=counters, counter_increments=increments
    )


def assert_trees_not_shuffled(plan):
    operators = [
        section.split("\n")[0]
        for section in plan.split("\n\n")
        if "node_values" in section
    ]
    assert operators and not [
        operator for operator in operators if "Exchange" in operator
    ]


def test_stream_scoring_does_not_shuffle_forests(spark, tables, monkeypatch):
    plans, original_update = [], LiveTable.update

    def spy_update(table, rows, batch_id):
        plans.append(get_physical_plan(rows))
        return original_update(table, rows, batch_id)

    monkeypatch.setattr(LiveTable, "update", spy_update)
    assert streams.stream_forest_scores(spark, tables).count() == 1
    assert_trees_not_shuffled(plans[-1])


def test_bucketed_round_trip_leaves_no_permanent_catalog_tables(spark, tmp_path):
    path = f"{tmp_path}/it's 100%, or %20 more"
    df = spark.range(50).repartition(3, "id")
    write_clustered(df, path, ["id"], 3, ["id"], {})
    loaded_df = read_clustered(spark, path, ["id"])
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    assert sorted(row.id for row in loaded_df.collect()) == list(range(50))
    assert "Exchange" not in get_physical_plan(loaded_df.groupBy("id").count())


def test_rounding_thresholds_preserves_root_splits_and_unseen_counter_path_lengths():
    rng = np.random.default_rng(0)
    points = np.array([rng.integers(-50, 50, 600), rng.random(600)])
    original, _ = kernel.fit_forest(
        points[:, :60], np.ones(60, np.int64), 100, 54, 5, rng
    )
    rounded = kernel.round_up_thresholds(original, 0)
    assert np.array_equal(rounded.value[:100], original.value[:100])
    assert not (rounded.value[100:][rounded.feature[100:] == 0] % 1).any()
    assert np.array_equal(
        kernel.mean_path_lengths(rounded, points),
        kernel.mean_path_lengths(original, points),
    )


def test_scoring_new_days_does_not_shuffle_forests_on_first_run_or_rerun(spark, tables):
    first_run_df, rerun_df = (
        jobs.forest_score_new_days(spark, tables, tables) for _ in range(2)
    )
    for scored_df in (first_run_df, rerun_df):
        assert_trees_not_shuffled(get_physical_plan(scored_df))
    assert sorted(first_run_df.collect()) == sorted(rerun_df.collect()) != []
