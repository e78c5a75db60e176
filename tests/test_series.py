"""Worked examples and error bounds for the series, feature, listing and sketch operators."""

import math
from datetime import date

import pytest

from tallywatch.operators import features, incidents, listing
from tallywatch.operators.series import fill_gaps, filter_recent_days
from tallywatch.plans import features as jobs
from tallywatch.plans.maintenance import page_activities
from tallywatch.plans.maintenance_sql import PAGE_ACTIVITIES_SQL
from tallywatch.sources.tables import read_counters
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

COUNTERS_WITH_GAPS = [10, 12, None, 11, None, None, 13, 9, 60, 10]


def test_forest_features_for_series_with_gaps_and_spike(spark):
    rows = group_by_series(
        features.forest_features(
            create_counter_df(spark, build_series_rows(COUNTERS_WITH_GAPS))
        )
    )[1, "web"]
    expected_ratios = [0, 1.2, 0, 1.5, 0, 0, 2.363636, 1.369565, 9.333333, 0.752688]
    assert [row["change_ratio"] for row in rows] == pytest.approx(
        expected_ratios, abs=1e-6
    )
    assert [row["scaled_counter"] for row in rows] == [
        (value or 0) / 60 for value in COUNTERS_WITH_GAPS
    ]


def test_fill_gaps_is_idempotent(spark):
    filled_df = fill_gaps(
        create_counter_df(spark, build_series_rows(COUNTERS_WITH_GAPS))
    )
    assert_same_rows(
        fill_gaps(filled_df).drop("is_filled"), filled_df.drop("is_filled")
    )


@pytest.mark.parametrize(("window_days", "first"), [(0, 0), (3, 2), (-2, 7)])
def test_window_has_inclusive_start_and_no_upper_bound(spark, window_days, first):
    recent_df = filter_recent_days(
        create_counter_df(spark, build_series_rows(range(10))), window_days, day(5)
    )
    assert sorted(row["counter"] for row in collect_records(recent_df)) == list(
        range(first, 10)
    )


@pytest.mark.parametrize(
    ("zone", "epoch"), [("UTC", 1711929600), ("Europe/Berlin", 1711922400)]
)
def test_date_epoch_is_midnight_in_given_time_zone(spark, zone, epoch):
    counters_df = create_counter_df(
        spark, build_series_rows([1], start=date(2024, 4, 1))
    )
    assert features.calendar_features(counters_df, zone).first().date_epoch == epoch


def test_spike_ranking_is_exact_beyond_double_precision(spark):
    max_int = 2**31 - 1
    assert max_int / (max_int - 1) == (max_int - 1) / (max_int - 2)
    rows = build_series_rows([max_int - 1, max_int], scenario="a") + build_series_rows(
        [max_int - 2, max_int - 1], scenario="b"
    )
    spikes_df = incidents.top_spikes(create_counter_df(spark, rows)).orderBy(
        "spike_rank"
    )
    assert [row["scenario"] for row in collect_records(spikes_df)] == ["b", "a"]


def test_pages_are_numbered_across_range_partitions(spark, hostile_dir, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counters_df = read_counters(spark, hostile_dir)
    pages_df = listing.page_activities(counters_df)
    assert_same_rows(pages_df, run_sql(PAGE_ACTIVITIES_SQL, hostile_dir))


def test_pagination_accepts_sort_order_and_page_number(spark, tmp_path):
    rows = (
        build_series_rows([5, 7, 5], scenario="a")
        + build_series_rows([6], scenario="b")
        + [(1, "b", day(1), None)]
    )
    data_dir = write_tables(tmp_path, daily_activities=rows)

    def collect_page_rows(**options):
        pages_df = page_activities(spark, data_dir, page_size=2, **options)
        return [
            row[:4] for row in pages_df.orderBy("page_no", "page_position").collect()
        ]

    assert collect_page_rows(order=["scenario,desc", "counter"]) == [
        rows[i] for i in (4, 3, 0, 2, 1)
    ]
    assert collect_page_rows(page_no=1) == [rows[0], rows[2]]
    with pytest.raises(ValueError, match="Cannot sort by"):
        collect_page_rows(order=["counter,sideways"])


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
def test_approx_quantiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = group_by_keys(read_counters(spark, data_dir).dropna(), "activity_id")
    estimates = group_by_keys(
        jobs.approx_counter_quantiles(spark, data_dir), "activity_id"
    )
    assert estimates.keys() == exact.keys()
    for key, (row,) in estimates.items():
        values = sorted(record["counter"] for record in exact[key])
        assert row["stored_rows"] == len(values)
        for percentile in (25, 50, 75, 95):
            min_rank = max(1, (percentile - 1) * len(values) // 100)
            max_rank = math.ceil((percentile + 1) * len(values) / 100)
            assert row[f"p{percentile}"] in values[min_rank - 1 : max_rank]


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
def test_active_series_are_estimated_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = """
        WITH stored AS (SELECT * FROM daily_activities WHERE counter IS NOT NULL)
        SELECT last AS activity_date, count(*) AS window_rows,
            count(DISTINCT (activity_id, scenario)) AS active_series,
            count(DISTINCT activity_id) AS active_activities
        FROM (SELECT DISTINCT activity_date AS last FROM stored)
        JOIN stored ON activity_date BETWEEN last - 30 AND last GROUP BY last"""
    exact = group_by_keys(run_sql(exact_sql, data_dir), "activity_date", "window_rows")
    estimates = group_by_keys(
        jobs.approx_active_series(spark, data_dir), "activity_date", "window_rows"
    )
    assert estimates.keys() == exact.keys()
    for key, (row,) in estimates.items():
        for column in ("active_series", "active_activities"):
            assert row[column] == pytest.approx(exact[key][0][column], rel=0.05, abs=2)
