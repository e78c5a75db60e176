"""Tests that streaming output is consistent across batch boundaries, input order and restarts."""

import time
from datetime import date, datetime
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tallywatch.operators.changes import filter_invalid_changes
from tallywatch.operators.kmeans_models import fit_kmeans_models
from tallywatch.plans import maintenance, streams
from tallywatch.schemas import TABLE_SCHEMAS
from tallywatch.sources.tables import read_counters, read_table, stream_table
from tallywatch.sources.versions import read_published
from tallywatch.streaming.changes import get_or_create_counter_replica
from tallywatch.streaming.live_table import LiveTable
from tallywatch.streaming.models import get_or_create_kmeans_model_table
from tallywatch.streaming.requests import serve_live
from tallywatch.streaming.runner import STATE_STORE_DEFAULTS
from tests.support import brute_force
from tests.support.building import (
    add_parquet_file,
    create_arrow_table,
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

# Maps each job to its streaming source table and the last table it writes in a micro-batch.
STREAMS = {
    streams.stream_daily_counters: ("counter_increments", "daily_counters"),
    streams.stream_gate_alerts: ("counter_increments", "alerts"),
    streams.stream_silences: ("counter_increments", "silences"),
    streams.stream_forest_scores: ("counter_increments", "scores"),
    streams.stream_apply_changes: ("activity_changes", "counters"),
    streams.stream_activity_stats: ("activity_changes", "baselines"),
    streams.stream_change_ratio: ("daily_activities", "change_ratios"),
    streams.stream_detect_requests: ("anomaly_requests", "answers"),
}
STABLE_COUNTERS = [100, 103, 98, 101, 99, 102, 97] * 8
NOON = datetime(2024, 6, 30, 12)


def copy_tables(source_dir, target_dir, without):
    for table_name in TABLE_SCHEMAS.keys() - {without}:
        add_parquet_file(
            target_dir, table_name, run_sql(f"SELECT * FROM {table_name}", source_dir)
        )


def run_and_fail_before_commit(job, spark, data_dir, output_dir, after_writing):
    """Run a job and inject a failure after it writes a table but before Spark commits the batch."""
    original_update = LiveTable.update

    def update_then_fail(table, *args, **kwargs):
        result = original_update(table, *args, **kwargs)
        if Path(table.path).name == after_writing:
            raise RuntimeError("planned failure")
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LiveTable, "update", update_then_fail)
        with pytest.raises(StreamingQueryException, match="planned failure"):
            job(spark, data_dir, output_dir)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_out_of_order_batches_with_crash_match_single_batch(
    spark, hostile_dir, tmp_path, job
):
    source_table, last_table = STREAMS[job]
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    copy_tables(hostile_dir, data_dir, without=source_table)
    source_rows = run_sql(f"SELECT * FROM {source_table}", hostile_dir)
    batch_indices = np.array_split(
        np.random.default_rng(0).permutation(source_rows.num_rows), 3
    )

    add_parquet_file(data_dir, source_table, source_rows.take(batch_indices[0]))
    job(spark, data_dir, output_dir)
    add_parquet_file(data_dir, source_table, source_rows.take(batch_indices[1]))
    run_and_fail_before_commit(
        job, spark, data_dir, output_dir, after_writing=last_table
    )
    add_parquet_file(data_dir, source_table, source_rows.take(batch_indices[2]))
    assert_same_rows(job(spark, data_dir, output_dir), job(spark, hostile_dir))

    if job is streams.stream_apply_changes:
        replica = get_or_create_counter_replica(
            read_counters(spark, data_dir), output_dir
        )
        assert_same_rows(
            replica.read(), maintenance.apply_activity_changes(spark, hostile_dir)
        )
        invalid_df = filter_invalid_changes(
            read_table(spark, hostile_dir, source_table)
        )
        assert_same_rows(spark.read.parquet(f"{output_dir}/quarantine"), invalid_df)


def test_alert_is_raised_then_retracted_by_negative_increment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", daily_activities=build_series_rows(STABLE_COUNTERS)
    )

    def process_increment(increment_id, amount):
        increment = [(increment_id, 1, "web", NOON, NOON, amount)]
        add_parquet_file(
            data_dir,
            "counter_increments",
            create_arrow_table("counter_increments", increment),
        )
        alerts_df = streams.stream_gate_alerts(
            spark, data_dir, str(tmp_path / "output")
        )
        return [
            (row["counter"], row["direction"]) for row in collect_records(alerts_df)
        ]

    assert process_increment(1, 500) == [(500, "high")]
    assert process_increment(1, 500) == [(500, "high")]
    assert process_increment(2, -400) == []


def test_state_store_is_off_heap_and_session_config_is_unchanged(
    spark, hostile_dir, tmp_path
):
    streams.stream_silences(spark, hostile_dir, str(tmp_path))
    assert any(tmp_path.glob("silences/_checkpoint/state/**/*.changelog"))
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_DEFAULTS)


def test_repeated_query_reuses_result_without_refitting(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", daily_activities=build_series_rows([*STABLE_COUNTERS, 900])
    )
    for request_id, window in [(1, None), (2, "-0")]:
        request = [(request_id, NOON, "isolation_tree", 1, window)]
        add_parquet_file(
            data_dir,
            "anomaly_requests",
            create_arrow_table("anomaly_requests", request),
        )
        responses_df = streams.stream_detect_requests(spark, data_dir, str(tmp_path))
    assert [row["latest_anomaly"] for row in collect_records(responses_df)] == [
        day(len(STABLE_COUNTERS))
    ] * 2
    assert read_published(spark, f"{tmp_path}/summaries").isEmpty()


def test_live_service_responds_from_latest_table_revision(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", daily_activities=build_series_rows(STABLE_COUNTERS)
    )
    counters_df = read_counters(spark, data_dir)
    output_dir = str(tmp_path / "output")
    input_streams = [
        stream_table(spark, data_dir, n)
        for n in ("anomaly_requests", "activity_changes")
    ]

    def append_and_wait(source_table, row, sink_table, condition):
        add_parquet_file(
            data_dir, source_table, create_arrow_table(source_table, [row])
        )
        deadline = time.monotonic() + 120
        while sink_table.read().filter(condition).isEmpty():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    def submit_request(request_id):
        request = (request_id, NOON, "isolation_tree", 1, None)
        append_and_wait(
            "anomaly_requests", request, job.table, f"request_id = {request_id}"
        )

    job = serve_live(
        *input_streams, counters_df, output_dir, interval="200 milliseconds"
    )
    try:
        submit_request(1)
        spike = (1, NOON, "save", 1, "web", day(30), 900)
        append_and_wait(
            "activity_changes",
            spike,
            get_or_create_counter_replica(counters_df, output_dir),
            "counter = 900",
        )
        submit_request(2)
    finally:
        job.stop()
    responses = group_by_keys(job.table.read(), "request_id")
    assert [responses[n,][0]["latest_anomaly"] for n in (1, 2)] == [None, day(30)]
    assert responses[1,][0]["revision"] < responses[2,][0]["revision"]


def test_new_days_update_nearest_cluster_center(spark, data_dir, tmp_path):
    history_df = read_counters(spark, data_dir).filter("activity_date <= '2024-05-31'")
    initial_models = group_by_series(fit_kmeans_models(history_df))
    training_rows = group_by_series(history_df.dropna())
    assignments = group_by_series(
        streams.stream_kmeans_update(spark, data_dir, str(tmp_path))
    )
    updated_models = group_by_series(
        get_or_create_kmeans_model_table(history_df, str(tmp_path)).read()
    )
    new_counters = brute_force.filter_date_range(
        brute_force.load_counters(data_dir), date(2024, 6, 1)
    )
    assert {
        k: [row["activity_date"] for row in rows] for k, rows in assignments.items()
    } == {key: list(days) for key, days in new_counters.items()}
    assert updated_models.keys() == initial_models.keys() | assignments.keys()
    for key in assignments.keys() & initial_models.keys():
        rows = assignments[key]
        centers = np.array(initial_models[key][0]["centers"])
        sizes = initial_models[key][0]["sizes"]
        for row, point in zip(
            rows, brute_force.build_kmeans_features(rows, training_rows[key])
        ):
            if len(sizes) < 20:
                assert (row["cluster_id"], row["is_anomaly"]) == (len(sizes), False)
                centers = np.vstack([centers, point])
                sizes = [*sizes, 1]
                continue
            cluster = row["cluster_id"]
            distances = np.linalg.norm(centers - point, axis=1)
            assert [row["distance"], distances[cluster]] == pytest.approx(
                [distances.min()] * 2
            )
            assert row["cluster_size"] == sizes[cluster]
            assert row["size_threshold"] == sorted(sizes)[(len(sizes) - 1) // 5]
            assert row["is_anomaly"] == (sizes[cluster] < row["size_threshold"])
            sizes[cluster] += 1
            centers[cluster] += (point - centers[cluster]) / sizes[cluster]
        assert updated_models[key][0]["sizes"] == sizes
        assert np.allclose(updated_models[key][0]["centers"], centers)


def test_center_updates_apply_exactly_once_after_crash(spark, hostile_dir, tmp_path):
    job = streams.stream_kmeans_update
    source_table = "daily_activities"
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")

    def append_batch(condition):
        add_parquet_file(
            data_dir,
            source_table,
            run_sql(f"SELECT * FROM {source_table} WHERE {condition}", hostile_dir),
        )

    append_batch("activity_date <= '2024-06-10'")
    job(spark, data_dir, output_dir)
    append_batch("activity_date BETWEEN '2024-06-11' AND '2024-06-20'")
    run_and_fail_before_commit(job, spark, data_dir, output_dir, after_writing="models")
    append_batch("activity_date > '2024-06-20'")
    assert_same_rows(job(spark, data_dir, output_dir), job(spark, hostile_dir))


def test_late_data_and_new_series_are_processed_exactly_once_after_crash(
    spark, tmp_path
):
    job = streams.stream_kmeans_update
    output_dir = str(tmp_path / "output")
    values = [100 + 10 * (i % 19) for i in range(140)]
    history = build_series_rows([*values[:50], 5000, None, *values[50:]])
    data_dir = write_tables(tmp_path / "data", daily_activities=history)
    assert job(spark, data_dir, output_dir).isEmpty()

    late_rows = [(1, "web", day(51), 9999), (1, "web", day(-1), None)]
    new_series_rows = build_series_rows(
        [9000, *values, 9001], scenario="new", start=date(2024, 6, 1)
    )
    add_parquet_file(
        data_dir,
        "daily_activities",
        create_arrow_table("daily_activities", late_rows + new_series_rows[:10]),
    )
    run_and_fail_before_commit(job, spark, data_dir, output_dir, after_writing="models")
    add_parquet_file(
        data_dir,
        "daily_activities",
        create_arrow_table("daily_activities", new_series_rows[10:]),
    )
    assignments = group_by_series(job(spark, data_dir, output_dir))

    assert [(row["counter"], row["is_anomaly"]) for row in assignments[1, "web"]] == [
        (9999, True)
    ]
    assert [row["cluster_id"] for row in assignments[1, "new"][:20]] == list(range(20))
    assert (
        len(assignments[1, "new"]) == len(new_series_rows)
        and assignments[1, "new"][-1]["is_anomaly"]
    )
    models = group_by_series(
        get_or_create_kmeans_model_table(
            read_counters(spark, data_dir), output_dir
        ).read()
    )
    point_counts = {key[1]: sum(model["sizes"]) for key, (model,) in models.items()}
    assert point_counts == {"web": len(history) + 1, "new": len(new_series_rows)}
    assert spark.read.parquet(f"{output_dir}/quarantine").collect() == late_rows[1:]


def test_live_responses_follow_arrival_order_after_crash(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", daily_activities=build_series_rows(STABLE_COUNTERS)
    )
    job = partial(streams.serve_live_requests, requests_table="live_requests")

    def append_batch(request_ids, *changes):
        request_rows = [
            (request_id, NOON, "isolation_tree", 1, None) for request_id in request_ids
        ]
        add_parquet_file(
            data_dir, "live_requests", create_arrow_table("live_requests", request_rows)
        )
        add_parquet_file(
            data_dir,
            "activity_changes",
            create_arrow_table("activity_changes", changes),
        )

    append_batch([1, 1])
    job(spark, data_dir, str(tmp_path))
    append_batch([2], (1, datetime(2024, 7, 2), "save", 1, "web", day(30), 900))
    run_and_fail_before_commit(
        job, spark, data_dir, str(tmp_path), after_writing="answers"
    )
    job(spark, data_dir, str(tmp_path))
    append_batch([2, 3], (2, datetime(2024, 7, 3), "save", 1, "web", day(30), 100))
    responses_df = job(spark, data_dir, str(tmp_path)).select(
        "request_id", "revision", "latest_anomaly"
    )
    assert sorted(responses_df.collect()) == [
        (1, 1, None),
        (2, 2, day(30)),
        (3, 3, None),
    ]
