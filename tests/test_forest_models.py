"""Tests for persisted isolation forest models: tree structure and scoring of unseen days."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tallywatch.operators.features import forest_features
from tallywatch.operators.forest import ForestParams, forest_scores
from tallywatch.operators.forest_models import fit_forest_models, score_days
from tallywatch.plans import forest as jobs
from tallywatch.plans import streams
from tallywatch.plans.streams_sql import DAILY_COUNTERS_SQL
from tallywatch.schemas import COUNTER_KEY
from tallywatch.sources.tables import read_counters
from tallywatch.sources.versions import read_published
from tests.support import brute_force, laws
from tests.support.building import build_series_rows, write_tables
from tests.support.comparing import group_by_series, collect_records, run_sql

TRAIN_UNTIL = date(2024, 5, 31)


def test_trees_respect_size_limits_and_splits_are_unbiased(spark, data_dir, stored):
    result = group_by_series(jobs.forest_fit(spark, data_dir))
    root_splits = []
    feature_counts = Counter()
    assert result.keys() == stored.keys()
    for key, trees in result.items():
        num_days = len(brute_force.filled(stored[key]))
        assert sorted(tree["tree_no"] for tree in trees) == list(range(100))
        for tree in trees:
            depth = tree["tree_depth"]
            assert tree["sample_size"] == (9 * num_days + 5) // 10
            assert depth <= tree["depth_limit"] == math.floor(math.log2(num_days))
            assert depth + 1 <= tree["leaf_count"] <= min(tree["sample_size"], 2**depth)
            assert (
                (tree["root_feature"] is None)
                == (tree["root_cut"] is None)
                == (depth == 0)
            )
            if len(set(stored[key].values())) > 10:
                root_splits.append(tree["root_cut"])
                feature_counts[tree["root_feature"]] += 1
    assert 0 <= min(root_splits, default=0) and max(root_splits, default=1) <= 1
    if len(root_splits) > 1000:
        assert np.mean(root_splits) == pytest.approx(0.5, abs=0.03)
        assert feature_counts["counter"] == pytest.approx(
            feature_counts["ratio"], rel=0.1
        )


def test_persisted_models_reproduce_detector_scores(
    spark, data_dir, forest_days, tmp_path
):
    jobs.forest_fit(spark, data_dir, str(tmp_path))
    models = read_published(spark, f"{tmp_path}/models")
    scored = group_by_series(
        score_days(forest_features(read_counters(spark, data_dir)), models)
    )
    for key, rows in forest_days.items():
        if len(rows) > 1:
            for column in ("score", "score_threshold"):
                actual, expected = (
                    [row[column] for row in days] for days in (scored[key], rows)
                )
                assert np.allclose(actual, expected, rtol=0, atol=1e-12)


def test_model_scores_with_its_training_features(spark, hostile_dir):
    counters = read_counters(spark, hostile_dir)
    params = ForestParams(features=("change_ratio",))
    scored_df = score_days(
        forest_features(counters), fit_forest_models(counters, params)
    )
    direct_df = forest_scores(counters, params).selectExpr(
        *COUNTER_KEY, "score AS direct"
    )
    joined = scored_df.dropna().join(direct_df, COUNTER_KEY).toArrow()
    assert joined.num_rows and np.allclose(
        joined["score"], joined["direct"], rtol=0, atol=1e-12
    )


def test_new_days_are_scored_by_forests_fitted_on_training_days(
    spark, data_dir, stored
):
    result = group_by_series(jobs.forest_score_new_days(spark, data_dir))
    score_pairs = []
    assert result.keys() == {
        key for key, days in stored.items() if max(days) > TRAIN_UNTIL
    }
    for key, rows in result.items():
        days = brute_force.filled(stored[key])
        points = brute_force.build_forest_features(days.values())
        train_series = brute_force.filter_date_range(
            {key: stored[key]}, last=TRAIN_UNTIL
        ).get(key)
        num_train_days = len(brute_force.filled(train_series)) if train_series else 0
        assert [row["activity_date"] for row in rows] == [
            day for day in days if day > TRAIN_UNTIL
        ]
        assert [(row["counter"], row["change_ratio"]) for row in rows] == points[
            -len(rows) :
        ]
        assert {row["train_days"] for row in rows} == {num_train_days}
        if num_train_days < 2:
            predictions = {
                (row["score"], row["score_threshold"], row["is_outlier"])
                for row in rows
            }
            assert predictions == {(None, None, False)}
        elif num_train_days <= laws.MAX_DAYS_FOR_BRUTE_FORCE:
            expected = brute_force.compute_expected_scores(
                points[:num_train_days], points
            )
            score_pairs += zip((row["score"] for row in rows), expected[-len(rows) :])
            threshold = (
                expected[:num_train_days].mean() + 2 * expected[:num_train_days].std()
            )
            assert rows[0]["score_threshold"] == pytest.approx(threshold, abs=0.1)
            if num_train_days > 2:
                assert all(
                    r["is_outlier"] == (r["score"] > r["score_threshold"]) for r in rows
                )
    laws.assert_scores_close(score_pairs, worst=0.15, typical=0.05)


def test_data_after_training_cutoff_does_not_leak_into_model(spark, tmp_path):
    train_rows = build_series_rows([100, 103, 98, 101, 99] * 4, start=date(2024, 5, 1))
    models = []
    for name, future_rows in [
        ("without", []),
        ("with", build_series_rows([7], start=date(2024, 6, 9))),
    ]:
        data_dir = write_tables(
            tmp_path / name, daily_activities=train_rows + future_rows
        )
        jobs.forest_score_new_days(spark, data_dir, data_dir)
        models.append(
            collect_records(read_published(spark, f"{data_dir}/models/{TRAIN_UNTIL}"))
        )
    assert models[0] == models[1] != []


def test_streamed_days_are_scored_by_forests_fitted_on_history(
    spark, data_dir, stored, forest_days
):
    streamed = defaultdict(dict)
    for row in collect_records(run_sql(DAILY_COUNTERS_SQL, data_dir)):
        key = row["activity_id"], row["scenario"]
        if len(stored.get(key, ())) > 1 and row["activity_date"] > max(stored[key]):
            streamed[key][row["activity_date"]] = row["counter"]

    result = group_by_series(streams.stream_forest_scores(spark, data_dir))
    score_pairs = []
    assert result.keys() == streamed.keys()
    for key, rows in result.items():
        days, num_train_days = brute_force.filled(stored[key] | streamed[key]), len(
            forest_days[key]
        )
        points = brute_force.build_forest_features(days.values())
        new_points = [point for day, point in zip(days, points) if day in streamed[key]]
        assert [row["activity_date"] for row in rows] == sorted(streamed[key])
        assert [(row["counter"], row["change_ratio"]) for row in rows] == new_points
        assert {row["score_threshold"] for row in rows} == {
            forest_days[key][0]["score_threshold"]
        }
        scores_vary = len({row["score"] for row in forest_days[key]}) > 1
        for row in rows:
            assert row["is_outlier"] == (
                scores_vary and row["score"] > row["score_threshold"]
            )
        if num_train_days <= laws.MAX_DAYS_FOR_BRUTE_FORCE:
            expected = brute_force.compute_expected_scores(
                points[:num_train_days], new_points
            )
            score_pairs += zip((row["score"] for row in rows), expected)
    assert {row["is_outlier"] for rows in result.values() for row in rows} == {
        False,
        True,
    }
    laws.assert_scores_close(score_pairs, worst=0.15, typical=0.05)
