"""Test the detection entry point with single queries, request batches and request streams."""

import json
from datetime import date
from pathlib import Path

import pytest

from tallywatch.operators.changes import apply_changes
from tallywatch.operators.detection import detect
from tallywatch.operators.questions import (
    run_queries,
    deduplicate_requests,
    join_request_summaries,
    summarize_query_results,
)
from tallywatch.operators.responses import UNKNOWN_MODEL_LINE, build_response_texts
from tallywatch.plans import requests as jobs
from tallywatch.plans import streams
from tallywatch.plans.forest import forest_anomaly_report
from tallywatch.plans.kmeans import kmeans_anomaly_report
from tallywatch.plans.requests_sql import REQUEST_OUTCOMES_SQL
from tallywatch.sources.tables import read_counters, read_table
from tallywatch.sources.versions import get_current_version, read_published
from tests.support import brute_force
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
from tests.support.running import in_background

REQUEST_KEY_COLUMNS = ("model_type", "activity_id", "from_date")


def get_anomaly_dates(rows):
    return [row["activity_date"] for row in rows if row.get("is_anomaly", True)]


@pytest.fixture(scope="module")
def requests(data_dir):
    sql = f"SELECT * FROM ({REQUEST_OUTCOMES_SQL}) JOIN anomaly_requests USING (request_id)"
    return collect_records(run_sql(sql, data_dir))


@pytest.fixture(scope="module")
def answers(spark, data_dir):
    return group_by_keys(jobs.detect_anomalies(spark, data_dir), *REQUEST_KEY_COLUMNS)


@pytest.fixture(scope="module")
def two_spikes(spark):
    values = [100, 103, 98, 101, 99, 102, 97] * 14
    values[20] = values[80] = 200
    return create_counter_df(
        spark, build_series_rows(values) + build_series_rows(values, activity_id=2)
    )


@pytest.mark.parametrize(
    ("window", "expected"),
    [(None, [20, 80]), (0, [20, 80]), (40, [80]), ("+040", [80]), (-5, [])],
)
def test_single_query_detects_anomalies_within_window(two_spikes, window, expected):
    actual = group_by_series(
        detect(two_spikes, "isolation_tree", 2, window, today=day(97))
    )
    assert get_anomaly_dates(actual.pop((2, "web"), [])) == [
        day(offset) for offset in expected
    ]
    assert not actual


@pytest.mark.parametrize("model_type", ["isolation_tree", "k_means"])
def test_unknown_activity_has_no_anomalies(two_spikes, model_type):
    assert detect(two_spikes, model_type, activity_id=99).isEmpty()


@pytest.mark.parametrize(
    ("model_type", "window"),
    [
        ("kmeans", 0),
        (None, 0),
        *(("k_means", w) for w in ("", " 30", "7.5", 7.5, True, 10**10)),
    ],
)
def test_rejects_invalid_arguments(two_spikes, model_type, window):
    with pytest.raises(ValueError):
        detect(two_spikes, model_type, window_days=window)


def test_each_distinct_query_runs_once(requests, answers, stored):
    first_request_ids = {}
    for request in sorted(requests, key=lambda request: request["request_id"]):
        if request["rows_selected"]:
            first_request_ids.setdefault(
                tuple(request[name] for name in REQUEST_KEY_COLUMNS),
                request["request_id"],
            )
    assert answers.keys() == first_request_ids.keys()
    for (model_type, activity_id, from_date), rows in answers.items():
        preprocess = brute_force.filled if model_type == "isolation_tree" else dict
        expected = [
            (
                first_request_ids[model_type, activity_id, from_date],
                key[1],
                len(preprocess(days)),
            )
            for key, days in brute_force.filter_date_range(stored, from_date).items()
            if key[0] == activity_id
        ]
        actual = [
            (row["request_id"], row["scenario"], row["days_examined"]) for row in rows
        ]
        assert sorted(actual) == sorted(expected)


def test_batch_results_match_direct_calls(
    spark, data_dir, answers, forest_days, kmeans_days
):
    counters_df = read_counters(spark, data_dir)
    today = date(2030, 1, 1)

    def run_query(model_type, from_date):
        if from_date is None:
            return forest_days if model_type == "isolation_tree" else kmeans_days
        return group_by_series(
            detect(counters_df, model_type, None, (today - from_date).days, today)
        )

    with in_background(
        run_query, {(model_type, from_date) for model_type, _, from_date in answers}
    ) as futures:
        direct_results = {
            query_key: future.result() for query_key, future in futures.items()
        }
    for (model_type, activity_id, from_date), rows in answers.items():
        for row in rows:
            series_rows = direct_results[model_type, from_date].get(
                (activity_id, row["scenario"]), []
            )
            assert row["anomaly_dates"] == get_anomaly_dates(series_rows)


def test_shuffle_join_fallback_matches_broadcast_join(spark, hostile_dir):
    queries_df = deduplicate_requests(
        read_table(spark, hostile_dir, "anomaly_requests")
    )
    counters_df = read_counters(spark, hostile_dir)
    shuffle_join_df = run_queries(queries_df, counters_df, max_broadcast_rows=0)
    assert_same_rows(shuffle_join_df, run_queries(queries_df, counters_df))


def test_every_request_gets_one_response(spark, data_dir, requests, answers, tmp_path):
    lines_df = jobs.request_responses(spark, data_dir, str(tmp_path))
    responses = group_by_keys(lines_df.orderBy("line_no"), "request_id")
    expected, first_request_ids, routes = {}, {}, {}
    for request in sorted(requests, key=lambda request: request["request_id"]):
        request_id = request["request_id"]
        query_key = tuple(request[name] for name in REQUEST_KEY_COLUMNS)
        routes[request_id] = (
            first_request_ids.setdefault(query_key, request_id)
            if request["status"] == "ok"
            else request_id
        )
        expected[routes[request_id],] = request["status"], answers.get(query_key, [])
    assert responses.keys() == expected.keys()
    assert (
        dict(row[:2] for row in read_published(spark, f"{tmp_path}/routes").collect())
        == routes
    )

    for (response_id,), rows in responses.items():
        status, query_results = expected[response_id,]
        assert [row["line_no"] for row in rows] == list(range(1, len(rows) + 1))
        assert {(row["request_count"], row["response_code"]) for row in rows} == {
            (
                list(routes.values()).count(response_id),
                400 if status == "bad_request" else 200,
            )
        }
        scenarios = sorted(
            result["scenario"]
            for result in query_results
            for _ in result["anomaly_dates"]
        )
        if status == "ok" and scenarios:
            pairs = zip(scenarios, rows, strict=True)
            assert all(
                f"scenario={scenario}, date=" in row["line"] for scenario, row in pairs
            )
        else:
            message = UNKNOWN_MODEL_LINE if status == "unknown_model" else ""
            assert [row["line"] for row in rows] == [message]

    expected_texts = {
        key[0]: "<br>".join(row["line"] for row in rows)
        for key, rows in responses.items()
    }
    part_files = Path(get_current_version(spark, f"{tmp_path}/responses")).glob(
        "part-*"
    )
    written_parts = [
        json.loads(line)
        for file in part_files
        for line in file.read_bytes().splitlines()
    ]
    assert {
        part["request_id"]: part["text"] for part in written_parts
    } == expected_texts
    parts = group_by_keys(
        build_response_texts(lines_df, lines_per_part=2).orderBy("part_no"),
        "request_id",
    )
    assert {
        key[0]: "".join(row["text"] for row in rows) for key, rows in parts.items()
    } == expected_texts


@pytest.mark.parametrize(
    ("model_type", "report"),
    [("isolation_tree", forest_anomaly_report), ("k_means", kmeans_anomaly_report)],
)
def test_direct_response_matches_report_with_same_filters(
    spark, tmp_path, model_type, report
):
    values = [100 + i * i % 23 for i in range(300)]
    values[20] = values[280] = 900
    data_dir = write_tables(
        tmp_path,
        daily_activities=build_series_rows(values) + build_series_rows(values, 2),
    )
    (report_row,) = report(
        spark, data_dir, activity_id=2, window_days=200, today=day(299)
    ).collect()
    (response,) = jobs.respond(
        spark, data_dir, model_type, 2, "200", day(299)
    ).collect()
    assert (response.response_code, response.text) == (200, report_row.body)
    assert (
        response.text.count("counter=900") == 1 and "activityId=1" not in response.text
    )


def test_streaming_summaries_match_batch_results(spark, data_dir, requests, answers):
    result = group_by_keys(
        streams.stream_detect_requests(spark, data_dir), "request_id"
    )
    assert len(result) == len(requests)
    for request in requests:
        query_results = answers.get(
            tuple(request[name] for name in REQUEST_KEY_COLUMNS), []
        )
        anomaly_dates = [
            anomaly_date
            for row in query_results
            for anomaly_date in row["anomaly_dates"]
        ]
        is_valid = request["status"] == "ok"
        assert result[request["request_id"],] == [
            {
                **{key: request[key] for key in ("request_id", "status", "from_date")},
                "rows_selected": request["rows_selected"],
                "anomaly_count": len(anomaly_dates) if is_valid else None,
                "latest_anomaly": (
                    max(anomaly_dates, default=None) if is_valid else None
                ),
            }
        ]


def test_live_results_reflect_applied_changes(spark, data_dir):
    changes_df = read_table(spark, data_dir, "activity_changes")
    updated_df = apply_changes(read_counters(spark, data_dir), changes_df)
    requests_df = read_table(spark, data_dir, "anomaly_requests")
    summaries_df = summarize_query_results(
        run_queries(deduplicate_requests(requests_df), updated_df)
    )
    expected_df = join_request_summaries(requests_df, summaries_df).selectExpr(
        "*", "1L AS revision"
    )
    assert_same_rows(streams.serve_live_requests(spark, data_dir), expected_df)


def test_detector_agreement_compares_forest_and_kmeans(
    spark, data_dir, forest_days, kmeans_days
):
    result = group_by_series(jobs.detector_agreement(spark, data_dir))
    assert result.keys() == kmeans_days.keys()
    for key, (row,) in result.items():
        forest_dates = get_anomaly_dates(forest_days[key])
        kmeans_dates = get_anomaly_dates(kmeans_days[key])
        intersection = set(forest_dates) & set(kmeans_dates)
        union = set(forest_dates) | set(kmeans_dates)
        assert list(row.values())[2:] == [
            len(kmeans_days[key]),
            forest_dates,
            kmeans_dates,
            sorted(intersection),
            len(intersection) / len(union) if union else None,
        ]
