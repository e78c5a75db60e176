"""Tests for published tables: idempotent reruns, atomic writes and side output reconciliation."""

import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallywatch.plans import forest, kmeans, maintenance, requests
from tallywatch.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    new_scratch_path,
)
from tallywatch.sources.tables import read_counters, read_table
from tallywatch.sources.versions import (
    get_current_version,
    publish,
    publish_if_absent,
    read_published,
    list_version_folders,
)
from tallywatch.streaming.live_table import LiveTable
from tests.support.building import build_series_rows, write_tables
from tests.support.comparing import assert_same_rows, collect_records


def collect_sorted_ids(df, column="id"):
    return sorted(row[column] for row in collect_records(df))


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    table_path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, table_path)
    publish(spark.range(3), table_path)
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), table_path
        )
    assert collect_sorted_ids(read_published(spark, table_path)) == [0, 1, 2]
    publish(spark.range(5, 7), table_path)
    assert collect_sorted_ids(read_published(spark, table_path)) == [5, 6]
    assert collect_sorted_ids(publish_if_absent(spark.range(1), table_path)) == [5, 6]


def test_path_segment_with_comma_is_not_parsed_as_version(spark, tmp_path):
    table_path = f"{tmp_path}/v7,b/table"
    publish(spark.range(1), table_path)
    assert list_version_folders(spark, table_path) == [f"{table_path}/v000001"]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "example").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_cleanup_removes_only_intermediate_tables(spark):
    input_df = materialize(spark.range(3), "given")
    intermediate_files = []

    def build():
        inner_df = materialize_and_clean_up(
            lambda: materialize(input_df, "innermost"), "inner"
        )
        intermediate_files.extend(inner_df.inputFiles())
        return inner_df

    assert (
        collect_sorted_ids(materialize_and_clean_up(build, "result"))
        == collect_sorted_ids(input_df)
        == [0, 1, 2]
    )
    assert intermediate_files and not any(
        Path(path.removeprefix("file:")).exists() for path in intermediate_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={"spark.master": master}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "example")


def test_daily_run_overwrites_only_its_run_date(spark, hostile_dir, tmp_path):
    def run_daily_job(day, window_days):
        run_date = date(2024, 6, day)
        return forest.forest_anomalies_recent(
            spark, hostile_dir, str(tmp_path), run_date, window_days
        )

    previous_day_df = run_daily_job(29, 90)
    _ = run_daily_job(30, 90)
    rerun_df = run_daily_job(30, 30)
    assert_same_rows(
        read_published(spark, f"{tmp_path}/flagged_days/2024-06-29"), previous_day_df
    )
    assert_same_rows(
        read_published(spark, f"{tmp_path}/flagged_days/2024-06-30"), rerun_df
    )


@pytest.mark.parametrize(
    "job", [forest.forest_anomaly_report, kmeans.kmeans_anomaly_report]
)
def test_report_files_contain_each_line_once_in_order(
    spark, hostile_dir, tmp_path, job
):
    job(spark, hostile_dir, str(tmp_path))
    report_df = job(spark, hostile_dir, str(tmp_path)).filter("anomaly_count > 0")
    bodies = [
        row["body"]
        for row in collect_records(report_df.orderBy("activity_id", "scenario"))
    ]
    files = sorted(
        Path(get_current_version(spark, f"{tmp_path}/report")).glob("part-*")
    )
    text = b"".join(file.read_bytes() for file in files).decode()
    assert text.replace("<br>", "\n") == "<br>".join([*bodies, ""]).replace(
        "<br>", "\n"
    )


@pytest.mark.parametrize(
    "job", [forest.forest_score_new_days, kmeans.kmeans_assign_new_days]
)
def test_later_run_reuses_stored_models_for_new_days(spark, tmp_path, job):
    rows = build_series_rows([100, 103, 98, 101, 99] * 10, start=date(2024, 4, 20))
    earlier_df, later_df = (
        job(
            spark,
            write_tables(tmp_path / name, daily_activities=daily_rows),
            str(tmp_path),
        )
        for name, daily_rows in [("earlier", rows[:-1]), ("later", rows)]
    )
    assert_same_rows(later_df.filter(F.col("activity_date") < rows[-1][2]), earlier_df)
    assert later_df.count() == earlier_df.count() + 1
    assert len(list(tmp_path.glob("models/2024-05-31/v*"))) == 1


def test_invalid_changes_are_quarantined_once(spark, hostile_dir, tmp_path):
    maintenance.apply_activity_changes(spark, hostile_dir, str(tmp_path))
    invalid_ids = {
        change["change_id"]
        for change in collect_records(
            read_table(spark, hostile_dir, "activity_changes")
        )
        if None in (change["activity_id"], change["scenario"], change["activity_date"])
        or change["op"] not in ("save", "delete")
        or (change["op"], change["counter"]) == ("save", None)
    }
    assert collect_sorted_ids(
        read_published(spark, f"{tmp_path}/quarantine"), "change_id"
    ) == sorted(invalid_ids)


def test_rollup_rerun_applies_each_valid_increment_once(spark, hostile_dir, tmp_path):
    def sum_column(df, column):
        return df.agg(F.sum(column)).first()[0]

    for _ in range(2):
        maintenance.rollup_increments(spark, hostile_dir, str(tmp_path))
    increments_df = read_table(spark, hostile_dir, "counter_increments").distinct()
    counters_df, quarantine_df = (
        read_published(spark, f"{tmp_path}/{name}")
        for name in ("counters", "quarantine")
    )
    valid_amount = sum_column(increments_df, "amount") - sum_column(
        quarantine_df, "amount"
    )
    assert (
        sum_column(counters_df, "counter")
        == sum_column(read_counters(spark, hostile_dir), "counter") + valid_amount
    )
    assert (
        sum_column(counters_df, "increments") + quarantine_df.count()
        == increments_df.count()
    )


def test_rejected_requests_are_quarantined(spark, hostile_dir, tmp_path):
    requests.detect_anomalies(spark, hostile_dir, str(tmp_path))
    expected_df = requests.request_outcomes(spark, hostile_dir).filter("status <> 'ok'")
    rejected_df = read_published(spark, f"{tmp_path}/refused_requests")
    assert_same_rows(
        *(df.select("request_id", "status") for df in (rejected_df, expected_df))
    )


@pytest.mark.parametrize(
    ("max_deltas", "idle_rows", "full_versions"),
    [(20, 0, 1), (2, 0, 3), (2, 99, 1)],
    ids=["deltas", "rewritten", "merged"],
)
def test_live_table_handles_upserts_deletes_and_replays(
    spark, tmp_path, max_deltas, idle_rows, full_versions
):
    schema = "id int, value int"
    unchanged_rows = [(row_id, 0) for row_id in range(-idle_rows, 0)]
    table = LiveTable(spark, str(tmp_path), schema, ["id"], max_deltas)

    def apply_batch(batch_id, *rows):
        table.update(
            spark.createDataFrame(rows, schema), batch_id, F.col("value").isNull()
        )

    def contents(before=math.inf):
        rows = sorted(map(tuple, table.read(before).collect()))
        assert rows[:idle_rows] == unchanged_rows
        return rows[idle_rows:]

    assert table.read().isEmpty()
    table.seed(spark.createDataFrame([*unchanged_rows, (1, 10), (2, 20)], schema))
    table.seed(spark.createDataFrame([(9, 90)], schema))
    apply_batch(0, (2, 21), (3, 30), (3, 31))
    for _ in range(2):
        apply_batch(1, (1, None), (3, 32))
        assert contents(before=1) == [(1, 10), (2, 21), (3, 30), (3, 31)]
        assert contents() == [(2, 21), (3, 32)]
    apply_batch(2, (1, 11))
    assert contents() == [(1, 11), (2, 21), (3, 32)]
    assert len(list(tmp_path.glob("*full*"))) == full_versions
