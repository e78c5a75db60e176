"""Tests for the isolation forest detector and its downstream jobs."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tallywatch.operators import forest
from tallywatch.operators.changes import apply_changes
from tallywatch.operators.forest import ForestParams
from tallywatch.plans import features as feature_jobs
from tallywatch.plans import forest as jobs
from tallywatch.schemas import COUNTER_KEY
from tallywatch.sources.tables import read_counters, read_table
from tests.support import brute_force, laws
from tests.support.building import (
    create_counter_df,
    day,
    build_series_rows,
    write_tables,
)
from tests.support.comparing import (
    assert_same_rows,
    group_by_series,
    group_by_keys,
    collect_records,
    run_sql,
)

STABLE_COUNTERS = [100, 103, 98, 101, 99, 102, 97] * 8


def get_anomaly_dates(df):
    return sorted(
        row["activity_date"] for row in collect_records(df) if row["is_anomaly"]
    )


def test_predictions_are_consistent_with_scores_and_gate(forest_days, stored):
    laws.assert_forest_predictions(forest_days, stored)


def test_scores_match_brute_force_forests(forest_days):
    laws.assert_forest_scores(forest_days)


def test_flags_spike_and_missing_day(spark):
    values = [
        *STABLE_COUNTERS[:20],
        190,
        *STABLE_COUNTERS[21:40],
        None,
        *STABLE_COUNTERS[41:],
    ]
    assert get_anomaly_dates(
        forest.forest_anomalies(create_counter_df(spark, build_series_rows(values)))
    ) == [
        day(20),
        day(40),
    ]


def test_high_volume_scenario_masks_spike_in_low_volume_scenario(spark):
    low_volume_rows = build_series_rows(
        [2, 3] * 20 + [60] + [2, 3] * 5, scenario="quiet"
    )
    assert get_anomaly_dates(
        forest.forest_anomalies(create_counter_df(spark, low_volume_rows))
    ) == [day(40)]
    assert (
        get_anomaly_dates(
            forest.forest_anomalies(
                create_counter_df(
                    spark, low_volume_rows + build_series_rows(STABLE_COUNTERS)
                )
            )
        )
        == []
    )


def test_results_are_independent_of_row_order_partitioning_and_other_activities(
    spark, hostile_dir, configure
):
    counters = read_counters(spark, hostile_dir)
    expected = group_by_series(
        forest.forest_anomalies(counters).filter("activity_id = 7")
    )
    configure("spark.sql.shuffle.partitions", "3")
    single_activity_df = (
        counters.filter("activity_id = 7").orderBy("counter").repartition(5)
    )
    assert group_by_series(forest.forest_anomalies(single_activity_df)) == expected


def test_different_seeds_produce_different_scores(spark):
    counters = create_counter_df(spark, build_series_rows(STABLE_COUNTERS))
    first_df, second_df = (
        forest.forest_scores(counters, ForestParams(seed=seed)) for seed in (0, 1)
    )
    assert group_by_series(first_df) != group_by_series(second_df)


def test_counter_only_forest_scores_equal_counters_equally(spark):
    params = ForestParams(features=("counter",))
    rows = collect_records(
        forest.forest_scores(
            create_counter_df(spark, build_series_rows(STABLE_COUNTERS)), params
        )
    )
    assert len({(row["counter"], row["score"]) for row in rows}) == len(
        set(STABLE_COUNTERS)
    )


@pytest.mark.parametrize(
    "settings", [{"trees": 0}, {"sample_percent": 101}, {"features": ("weekday",)}]
)
def test_rejects_invalid_params(settings):
    with pytest.raises(ValueError):
        ForestParams(**settings)


def test_percentile_threshold_and_path_lengths(spark, data_dir, forest_days):
    result = group_by_series(jobs.forest_scores(spark, data_dir))
    assert result.keys() == forest_days.keys()
    for key, rows in result.items():
        scores = [row["score"] for row in rows]
        assert scores == [row["score"] for row in forest_days[key]]
        threshold = sorted(scores)[math.ceil(len(rows) * 95 / 100) - 1]
        scale = brute_force.average_path_length((len(rows) * 9 + 5) // 10)
        path_lengths = np.array([row["mean_path"] for row in rows])
        assert np.allclose(
            scores, 2 ** (-path_lengths / scale) if scale else 0.5, rtol=0, atol=1e-12
        )
        assert {row["p95_threshold"] for row in rows} == {threshold}
        assert all(row["above_p95"] == (row["score"] > threshold) for row in rows)


def test_score_outliers_include_days_filtered_out_by_gate(spark, data_dir, forest_days):
    result = group_by_series(jobs.score_outliers(spark, data_dir))
    for key, rows in forest_days.items():
        expected = [
            list(r.values())[:-1] for r in rows if r["score"] > r["score_threshold"]
        ]
        assert [list(row.values()) for row in result.get(key, [])] == expected


def test_anomaly_causes_match_single_feature_forests(spark, data_dir):
    counters = read_counters(spark, data_dir)
    anomalies = forest.forest_anomalies(counters).filter("is_anomaly")
    expected = anomalies.select(*COUNTER_KEY, "counter", "score")
    for feature in forest.FEATURES:
        feature_scores_df = forest.forest_scores(
            counters, ForestParams(features=(feature,))
        )
        expected = expected.join(
            feature_scores_df.selectExpr(
                *COUNTER_KEY, f"is_outlier AS unusual_{feature}"
            ),
            COUNTER_KEY,
        )
    assert_same_rows(jobs.forest_anomaly_causes(spark, data_dir), expected)


def test_daily_run_matches_detector_on_lookback_window(spark, data_dir, stored):
    window_df = read_counters(spark, data_dir).filter("activity_date >= '2024-04-01'")
    expected = (
        forest.forest_anomalies(window_df)
        .filter("is_anomaly")
        .drop("passes_gate", "is_anomaly")
    )
    recent_df = jobs.forest_anomalies_recent(spark, data_dir)
    assert_same_rows(recent_df.drop("activity_mean", "activity_sd"), expected)
    window_series = brute_force.filter_date_range(stored, date(2024, 4, 1))
    for row in collect_records(recent_df):
        activity_values = [
            v
            for key in window_series
            if key[0] == row["activity_id"]
            for v in window_series[key].values()
        ]
        baseline = row["activity_mean"], row["activity_sd"]
        assert baseline == pytest.approx(
            (np.mean(activity_values), np.std(activity_values))
        )


def test_report_lists_flagged_days(spark, data_dir, forest_days):
    report = group_by_series(jobs.forest_anomaly_report(spark, data_dir))
    assert report.keys() == forest_days.keys()
    for (activity_id, scenario), (row,) in report.items():
        lines = [
            f"activityId={activity_id}, scenario={scenario}, date={record['activity_date']}, "
            f"counter={record['counter']}, score={record['score']:.6f}"
            for record in forest_days[activity_id, scenario]
            if record["is_anomaly"]
        ]
        assert (row["anomaly_count"], row["body"]) == (len(lines), "<br>".join(lines))


def test_backtest_matches_separate_runs(spark, data_dir):
    counters = read_counters(spark, data_dir)
    runs = group_by_keys(jobs.forest_backtest(spark, data_dir), "run_date")
    month_ends = [date(2024, month, 1) - timedelta(days=1) for month in range(2, 8)]
    assert {run_date for (run_date,) in runs} <= set(month_ends)
    for run_date in month_ends:
        window_df = counters.filter(
            counters.activity_date.between(day(-90, run_date), run_date)
        )
        expected = collect_records(
            forest.forest_anomalies(window_df).filter("passes_gate").drop("passes_gate")
        )
        actual = [tuple(row.values())[1:] for row in runs.get((run_date,), [])]
        assert sorted(actual) == sorted(tuple(row.values()) for row in expected)


def test_stability_votes_are_consistent_with_expected_scores(
    spark, data_dir, forest_days
):
    result = group_by_series(jobs.forest_flag_stability(spark, data_dir))
    score_pairs = []
    scores_vary = []
    for key, days in forest_days.items():
        rows = result.get(key, [])
        passing_indices = [
            index for index, row in enumerate(days) if row["passes_gate"]
        ]
        assert [row["activity_date"] for row in rows] == [
            days[i]["activity_date"] for i in passing_indices
        ]
        scores_vary += [
            row["min_score"] < row["mean_score"] < row["max_score"] for row in rows
        ]
        if rows and len(days) <= laws.MAX_DAYS_FOR_BRUTE_FORCE:
            points = brute_force.build_forest_features(row["counter"] for row in days)
            expected = brute_force.compute_expected_scores(points)
            margins = expected - expected.mean() - 2 * expected.std()
            for row, index in zip(rows, passing_indices):
                score_pairs.append((row["mean_score"], expected[index]))
                if abs(margins[index]) > 0.1:
                    assert row["votes"] == (10 if margins[index] > 0 else 0)
    laws.assert_scores_close(score_pairs, worst=0.04)
    assert np.mean(scores_vary) > 0.9


def test_totals_are_aggregated_into_one_series_per_activity(spark, data_dir, stored):
    totals = defaultdict(Counter)
    for (activity_id, _), days in stored.items():
        totals[activity_id,].update(days)
    result = group_by_keys(
        jobs.activity_total_anomalies(spark, data_dir), "activity_id"
    )
    laws.assert_forest_predictions(result, totals)
    laws.assert_forest_scores(result)


def test_events_are_aggregated_into_one_series_per_user_and_type(spark, data_dir):
    counts = defaultdict(Counter)
    for event in collect_records(
        run_sql("SELECT ts, user_id, event_type FROM events", data_dir)
    ):
        if None not in event.values():
            counts[event["user_id"], event["event_type"]][event["ts"].date()] += 1
    result = group_by_keys(
        jobs.event_log_anomalies(spark, data_dir), "user_id", "event_type"
    )
    laws.assert_forest_predictions(result, counts)
    laws.assert_forest_scores(result)


def test_refresh_matches_full_recompute_and_marks_changed_series(
    spark, data_dir, stored
):
    changes = read_table(spark, data_dir, "activity_changes")
    updated_df = apply_changes(read_counters(spark, data_dir), changes).drop(
        "last_change_id"
    )
    refreshed_df = jobs.refresh_forest_anomalies(spark, data_dir)
    assert group_by_series(refreshed_df.drop("refitted")) == group_by_series(
        forest.forest_anomalies(updated_df)
    )
    for key, rows in group_by_series(refreshed_df).items():
        days = {
            row["activity_date"]: row["counter"] for row in rows if not row["is_filled"]
        }
        assert {row["refitted"] for row in rows} == {days != stored.get(key)}


def test_refreshes_apply_incrementally_and_ignore_stale_changes(spark, tmp_path):
    counters = build_series_rows(STABLE_COUNTERS) + build_series_rows(
        STABLE_COUNTERS, activity_id=2
    )

    def run_refresh(name, *changes):
        change_rows = [
            (
                change_id,
                datetime(2024, 7, change_id),
                op,
                activity_id,
                "web",
                day(9),
                counter,
            )
            for change_id, op, activity_id, counter in changes
        ]
        data_dir = write_tables(
            tmp_path / name, daily_activities=counters, activity_changes=change_rows
        )
        result = group_by_series(
            jobs.refresh_forest_anomalies(spark, data_dir, str(tmp_path))
        )
        return [
            (rows[9]["counter"], rows[9]["refitted"])
            for _, rows in sorted(result.items())
        ]

    assert run_refresh("first", (5, "save", 1, 500)) == [
        (500, True),
        (STABLE_COUNTERS[9], False),
    ]
    assert run_refresh("second", (6, "delete", 2, None)) == [(500, False), (0, True)]
    assert run_refresh("rerun", (6, "delete", 2, None)) == [(500, False), (0, True)]
    assert run_refresh("late", (2, "save", 1, 9), (3, "save", 2, 9)) == [
        (500, False),
        (0, False),
    ]
    assert run_refresh("newer", (7, "save", 2, 70)) == [(500, False), (70, True)]


def test_long_series_scores_match_brute_force_forest(spark):
    values = (
        np.random.default_rng(0).poisson([50, 60, 55, 52, 58, 20, 15] * 80).tolist()
    )
    values[300], values[400:403] = 400, [None] * 3
    (rows,) = group_by_series(
        forest.forest_anomalies(create_counter_df(spark, build_series_rows(values)))
    ).values()
    points = brute_force.build_forest_features(value or 0 for value in values)
    expected = brute_force.compute_expected_scores(points, trees=400)
    laws.assert_scores_close(zip((row["score"] for row in rows), expected, strict=True))


def test_shared_forest_scores_all_series_with_one_model(spark, data_dir):
    scored_df = jobs.shared_forest_scores(spark, data_dir)
    input_cols = scored_df.columns[:5]
    features_df = feature_jobs.forest_features(spark, data_dir)
    assert_same_rows(scored_df.select(input_cols), features_df.select(input_cols))

    rows = collect_records(scored_df)
    points = [(row["scaled_counter"], row["scaled_ratio"]) for row in rows]
    scores = np.array([row["score"] for row in rows])
    score_by_point = dict(zip(points, scores))
    assert [score_by_point[point] for point in points] == scores.tolist()
    (threshold,) = {row["score_threshold"] for row in rows}
    assert threshold == pytest.approx(scores.mean() + 2 * scores.std(), abs=1e-9)
    assert [row["is_outlier"] for row in rows] == (scores > threshold).tolist()
    expected = brute_force.compute_expected_scores(
        points, list(score_by_point), 300, 256, 8
    )
    laws.assert_scores_close(zip(score_by_point.values(), expected), typical=0.06)
