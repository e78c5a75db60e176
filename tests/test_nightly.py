"""Tests for the jobs that run both detectors: nightly detection and recall evaluation."""

from datetime import date, datetime

import pytest

from tallywatch import forest_anomalies, kmeans_anomalies
from tallywatch.plans.nightly import nightly_detection
from tallywatch.plans.requests import detector_recall
from tallywatch.schemas import COUNTER_KEY, KEY_SCHEMA
from tallywatch.sources.versions import read_published
from tests.support.building import day, build_series_rows, write_tables
from tests.support.comparing import assert_same_rows, group_by_series, group_by_keys

JULY_START = datetime(2024, 7, 1)
FOREST_COLUMNS = ("passes_gate", "score", "score_threshold", "forest_anomaly")
KMEANS_COLUMNS = ("cluster_size", "size_threshold", "kmeans_anomaly")


def run_detectors_separately(counters):
    """Run each detector independently and join the results on the counter key."""
    kmeans_df = kmeans_anomalies(counters).withColumnRenamed(
        "is_anomaly", "kmeans_anomaly"
    )
    forest_df = forest_anomalies(counters).withColumnRenamed(
        "is_anomaly", "forest_anomaly"
    )
    return forest_df.join(kmeans_df.drop("counter"), COUNTER_KEY, "left").drop(
        "is_filled"
    )


def test_feeds_are_merged_in_precedence_order(spark, tmp_path):
    def build_payload_row(payload_id, day_offset, counter):
        key = f'{{"activityId":1,"scenario":"web","date":"{day(day_offset)}"}}'
        return payload_id, JULY_START, f'{{"id":{key},"counter":{counter}}}'

    def build_increment_row(increment_id, day_offset, amount):
        return (
            increment_id,
            1,
            "web",
            datetime(2024, 1, 1 + day_offset),
            JULY_START,
            amount,
        )

    operations = [
        ("save", 3, 40),
        ("delete", 4, None),
        ("delete", 5, 9),
        ("drop", 0, 9),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        daily_activities=build_series_rows([10] * 7)
        + [(1, "web", day(n), None) for n in (7, 8)],
        activity_staging=[
            (n, "a", "1", "web", str(day(n)), "20" if n else "?") for n in range(4)
        ],
        activity_payloads=[
            build_payload_row(1, 2, 29),
            build_payload_row(2, 2, 30),
            build_payload_row(3, 3, 30),
            *[(4, JULY_START, "{")] * 2,
        ],
        activity_changes=[
            (n, JULY_START, op, 1, "web", day(n), value) for op, n, value in operations
        ],
        counter_increments=[
            *[build_increment_row(1, 5, 5)] * 2,
            build_increment_row(2, 6, 2**31 - 1),
            build_increment_row(3, 7, 7),
            build_increment_row(4, 0, None),
        ],
    )
    result_df = nightly_detection(
        spark, data_dir, str(tmp_path), today=day(8), window_days=7
    )
    upserted = [(20, "staging"), (30, "payload"), (40, "change")]
    incremented = [(5, "increment"), (2**31 + 9, "increment"), (7, "increment")]
    assert [row[3:5] for row in sorted(result_df.collect())] == [
        *upserted,
        (0, "filled"),
        *incremented,
    ]
    published_rows = sorted(read_published(spark, f"{tmp_path}/counters").collect())
    assert [row[3:] for row in published_rows] == [
        (10, "stored"),
        *upserted,
        *incremented,
        (None, "stored"),
    ]
    assert sorted(
        row[:3] for row in read_published(spark, f"{tmp_path}/quarantine").collect()
    ) == [
        ("change", 0, "unknown_op"),
        ("increment", 4, "missing_amount"),
        ("payload", 4, "malformed"),
        ("staging", 0, "bad_counter"),
    ]


def test_nightly_run_is_idempotent_and_matches_standalone_detectors(
    spark, small_dir, tmp_path
):
    result_df = nightly_detection(spark, small_dir, str(tmp_path))
    nightly_detection(spark, small_dir, str(tmp_path))
    flagged_df = read_published(spark, f"{tmp_path}/flagged_days/2024-07-07")
    assert_same_rows(flagged_df, result_df.filter("forest_anomaly OR kmeans_anomaly"))
    recent_df = read_published(spark, f"{tmp_path}/counters")
    recent_df = recent_df.filter(recent_df.activity_date >= date(2024, 4, 8)).drop(
        "source"
    )
    assert_same_rows(result_df.drop("source"), run_detectors_separately(recent_df))


def test_recall_matches_detector_predictions_on_injected_anomalies(
    spark, data_dir, stored, tmp_path
):
    trials = group_by_keys(detector_recall(spark, data_dir, str(tmp_path)), "trial")
    recall_metrics = group_by_keys(
        read_published(spark, f"{tmp_path}/recall"), "trial", "detector"
    )
    nonzero_dates = {
        key: [activity_date for activity_date in days if days[activity_date]]
        for key, days in stored.items()
    }
    injected_dates = {
        key: dates[(len(dates) - 1) // 2]
        for key, dates in nonzero_dates.items()
        if dates
    }
    for trial, factor in [("spike", 3), ("outage", 0)]:
        rows = [
            (
                *key,
                activity_date,
                value * factor if injected_dates.get(key) == activity_date else value,
            )
            for key, days in stored.items()
            for activity_date, value in days.items()
        ]
        counters = spark.createDataFrame(rows, f"{KEY_SCHEMA}, counter bigint")
        predictions, expected = group_by_series(run_detectors_separately(counters)), []
        for key, activity_date in injected_dates.items():
            (injected_row,) = [
                row for row in predictions[key] if row["activity_date"] == activity_date
            ]
            other_rows = [row for row in predictions[key] if row is not injected_row]
            forest_values, kmeans_values = (
                [
                    *map(injected_row.get, columns),
                    sum(bool(row[columns[-1]]) for row in other_rows),
                ]
                for columns in (FOREST_COLUMNS, KMEANS_COLUMNS)
            )
            expected.append(
                (
                    trial,
                    *key,
                    activity_date,
                    injected_row["counter"],
                    *forest_values,
                    *kmeans_values,
                )
            )
        assert sorted(tuple(row.values()) for row in trials[trial,]) == sorted(expected)
        for detector in ("forest", "kmeans"):
            true_positives = sum(row[f"{detector}_found"] for row in trials[trial,])
            assert recall_metrics[trial, detector][0]["recall"] == pytest.approx(
                true_positives / len(injected_dates)
            )
