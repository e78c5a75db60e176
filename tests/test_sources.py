"""Tests for JDBC reads, CSV snapshots and strict JSON payload parsing."""

import os
import uuid
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tallywatch.plans.requests import respond
from tallywatch.sources import json_saves, snapshots
from tallywatch.sources.database import COLUMN_NAMES, Database, read_database
from tallywatch.sources.tables import read_counters
from tallywatch.sources.versions import get_current_version
from tests.support.building import (
    create_counter_df,
    day,
    build_series_rows,
    create_table_df,
)
from tests.support.comparing import assert_same_rows, get_physical_plan, collect_records

TODAY = date(2024, 6, 30)
KEY_JSON = '{"activityId":7,"scenario":"web","date":"2024-01-31"}'
# Synthetic payloads, several deliberately invalid, mapped to the expected status and counter.
PAYLOAD_CASES = {
    f'{{"id":{KEY_JSON},"counter":5}}': ("ok", 5),
    f' \n{{"id":{KEY_JSON}}}\t': ("ok", 0),
    f'{{"id":{KEY_JSON},"counter":1,"counter":"2"}}': ("ok", 2),
    f'{{"id":{KEY_JSON},"counter":"x","counter":null}}': ("ok", 0),
    f'{{"id":7,"id":{KEY_JSON},"Counter":3,"seal":[1]}}': ("ok", 0),
    f'{{"id":{KEY_JSON},"id":null}}': ("bad_key", None),
    f'{{"id":{KEY_JSON},"id":7}}': ("bad_key", None),
    f'{{"id":{KEY_JSON},"id":{{"activityId":7}}}}': ("bad_key", None),
    f'{{"id":{KEY_JSON[:-1]},"scenario":5}}}}': ("bad_key", None),
    f'{{"id":[{KEY_JSON}]}}': ("bad_key", None),
    f'{{"ID":{KEY_JSON}}}': ("bad_key", None),
    f'{{"id":{KEY_JSON},"counter":1e2}}': ("bad_counter", None),
    f'{{"id":{KEY_JSON},"counter":""}}': ("bad_counter", None),
    f'{{"id":{KEY_JSON},"counter":05}}': ("malformed", None),
    f'{{"id":{KEY_JSON},"counter":NaN}}': ("malformed", None),
    f'{{"id":{KEY_JSON},"counter":5,}}': ("malformed", None),
    f'{{"id":{KEY_JSON},"note":"\\q"}}': ("malformed", None),
    f'{{"id":{KEY_JSON},"note":"two\nlines"}}': ("malformed", None),
    f'{{"id":{KEY_JSON}}}] trailing': ("malformed", None),
    f"{{'id':{KEY_JSON}}}": ("malformed", None),
}


@pytest.fixture(scope="module")
def database(spark, hostile_dir):
    """Create an embedded in-memory Derby database populated with the test counters."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    db = Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    column_types = {"createTableColumnTypes": "Scenario VARCHAR(600)"}
    counters_df = read_counters(spark, hostile_dir).toDF(*COLUMN_NAMES)
    counters_df.write.jdbc(db.url, db.table, properties=column_types)
    return db


@pytest.mark.parametrize(
    ("activity_id", "window_days", "condition"),
    [
        (None, 0, "true"),
        (2**63 - 1, 0, f"activity_id = {2**63 - 1}"),
        (7, 30, "activity_id = 7 AND activity_date >= '2024-05-31'"),
        (None, 1, "activity_date >= '2024-06-29'"),
        (None, -3, "activity_date >= '2024-07-03'"),
    ],
)
def test_jdbc_read_returns_matching_rows_unchanged(
    spark, hostile_dir, database, activity_id, window_days, condition
):
    actual_df = read_database(spark, database, activity_id, window_days, TODAY)
    assert_same_rows(actual_df, read_counters(spark, hostile_dir).filter(condition))


def test_jdbc_read_is_partitioned_and_pushes_down_filters(spark, database):
    plan = get_physical_plan(read_database(spark, database, 7, 30, TODAY))
    assert (
        "*EqualTo(Activity_ID,7)" in plan
        and "*GreaterThanOrEqual(Date,2024-05-31)" in plan
    )
    assert "numPartitions=8" in plan


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text('\r\n",\\\x00 #a'), min_size=40, max_size=40))
def test_snapshot_round_trips_arbitrary_scenario_strings(
    spark, tmp_path_factory, scenarios
):
    rows = [(i, text, day(i), i or None) for i, text in enumerate(scenarios)]
    counters_df = create_counter_df(spark, rows)
    table_path = str(tmp_path_factory.mktemp("snapshot"))
    snapshots.write_snapshot(counters_df, table_path)
    assert_same_rows(
        snapshots.read_snapshot(spark, table_path).drop("month_folder"), counters_df
    )


def test_new_snapshot_replaces_all_month_partitions(spark, tmp_path):
    for num_days in (70, 40):
        snapshots.write_snapshot(
            create_counter_df(spark, build_series_rows([1] * num_days)), str(tmp_path)
        )
    files = sorted(Path(get_current_version(spark, str(tmp_path))).glob("*/*.csv"))
    assert [file.parent.name for file in files] == [
        "month_folder=2024-01",
        "month_folder=2024-02",
    ]
    assert (
        files[0]
        .read_text()
        .startswith('"activity_id","scenario","activity_date","counter"\n')
    )
    assert snapshots.read_snapshot(spark, str(tmp_path)).count() == 40


def test_json_parsing_is_strict_and_uses_last_duplicate_key(spark):
    rows = [
        (payload_id, datetime(2024, 7, 1), body)
        for payload_id, body in enumerate(PAYLOAD_CASES)
    ]
    saves = collect_records(
        json_saves.parse_saves(create_table_df(spark, "activity_payloads", rows))
    )
    assert {
        rows[s["payload_id"]][2]: (s["status"], s["counter"]) for s in saves
    } == PAYLOAD_CASES
