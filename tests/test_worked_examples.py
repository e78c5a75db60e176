"""Small test cases with hand-calculated expected results.

Most use nine identical counters and one outlier, which then lies exactly three standard deviations
from the mean: nine 10s and one 110 have a mean of 20 and a population standard deviation of 30.
"""

from datetime import date, datetime

import pytest

from tallywatch.plans import gate, incidents, requests
from tests.support.building import day, build_series_rows, write_tables

COUNTERS_WITH_SPIKE = [10] * 9 + [110]
JUNE = date(2024, 6, 21)
NOON = datetime(2024, 6, 30, 12)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on the given input tables and asserts its output rows."""

    def assert_job_output(job, counters, expected, **tables):
        rows = job(
            spark, write_tables(tmp_path, daily_activities=counters, **tables)
        ).collect()
        assert sorted(map(tuple, rows)) == [pytest.approx(row) for row in expected]

    return assert_job_output


def test_outages_merge_consecutive_zero_and_missing_days(check):
    expected = [
        (1, "web", day(0), day(0), 1, 0, 0.0, 0.0),
        (1, "web", day(3), day(5), 3, 2, 6.0, 18.0),
        (1, "web", day(7), day(7), 1, 0, 2.0, 2.0),
    ]
    check(
        incidents.outage_runs,
        build_series_rows([0, 6, 12, None, 0, None, -4, 0]),
        expected,
    )


def test_series_is_silent_only_when_inactivity_exceeds_longest_gap(check):
    counters = (
        build_series_rows([1, None, None, None, None, 2], 1, "patient", JUNE)
        + build_series_rows([3, None, 4], 1, "stopped", JUNE)
        + build_series_rows([5], 2, "alone", JUNE)
    )
    expected = [
        (1, "stopped", day(2, JUNE), 4, 7, 1, True),
        (2, "alone", JUNE, 5, 9, 0, False),
    ]
    check(incidents.silent_series, counters, expected)


def test_incident_counts_high_and_missing_days(check):
    counters = (
        build_series_rows([10] * 4 + [110] + [10] * 5, 1)
        + build_series_rows([10, 12, 10, 12, None, 10, 12], 2)
        + build_series_rows([7] * 5, 3)
        + build_series_rows([7] * 5, 4)
        + build_series_rows([7] * 4, 5)
    )
    check(incidents.incident_days, counters, [(day(4), 4, 1, 1, 2, 0.5)])


def test_episode_ends_when_direction_changes(check):
    # The 20 stored counters have a mean of 102 and a standard deviation of about 6.2.
    counters = build_series_rows([100] * 17 + [115, 125, None, None, 100])
    expected = [
        (1, "web", day(17), day(18), "high", 2, 125, day(18), 36.0),
        (1, "web", day(19), day(20), "low", 2, 0, day(19), -204.0),
    ]
    check(incidents.deviation_episodes, counters, expected)


def test_outlier_total_is_attributed_to_top_three_scenarios(check):
    values = {"a": [1] * 9 + [81], "b": [2] * 9 + [32], "c": [3] * 10, "d": [10] * 9}
    counters = [
        row
        for scenario in values
        for row in build_series_rows(values[scenario], 1, scenario)
    ]
    expected = [
        (1, day(9), 1, "a", 116, 81, 72.0, 0.8),
        (1, day(9), 2, "b", 116, 32, 27.0, 0.3),
        (1, day(9), 3, "c", 116, 3, 0.0, 0.0),
    ]
    check(incidents.scenario_contributions, counters, expected)


def test_high_volume_scenario_masks_low_volume_outlier(check):
    # The pooled mean is 110 and the pooled variance is 450 + 90 ** 2.
    counters = (
        build_series_rows(COUNTERS_WITH_SPIKE, 1, "quiet")
        + build_series_rows([200] * 10, 1, "busy")
        + build_series_rows(COUNTERS_WITH_SPIKE, 2)
    )
    check(gate.masked_outliers, counters, [(1, "quiet", day(9), 110, 3.0, 0.0)])


def test_weekday_outliers_use_same_weekday_baseline(check):
    counters = build_series_rows(
        [value for monday in COUNTERS_WITH_SPIKE for value in [monday] + [110] * 6]
    )
    check(
        gate.weekday_outliers, counters, [(1, "web", day(63), 110, 1, 10, 20.0, 30.0)]
    )


def test_level_shift_is_flagged_in_backtest_but_not_over_full_history(check):
    # Within their own windows, the second high day has a z-score of sqrt(4.5), the third sqrt(3).
    expected = [
        (1, "web", day(9), 110, 10, 20.0, 30.0, False),
        (1, "web", day(10), 110, 11, 310 / 11, 100 * 18**0.5 / 11, False),
    ]
    check(gate.gate_backtest, build_series_rows([10] * 9 + [110] * 9), expected)


def test_counter_exactly_at_threshold_is_not_flagged(check):
    # Among the eight rows of the shortest window, the spike has a z-score of sqrt(7).
    expected = [
        (1, window, num_stddevs, 8 if window == 7 else 10, int(num_stddevs == 2), 0)
        for window in (0, 7, 30, 90, 365)
        for num_stddevs in (2, 3, 4)
    ]
    check(
        gate.gate_sensitivity,
        build_series_rows(COUNTERS_WITH_SPIKE, start=JUNE),
        expected,
    )


def test_deleting_extreme_outlier_flags_unchanged_row(check):
    changes = [(1, NOON, "delete", 1, "web", day(10), None)]
    expected = [
        (1, "web", day(9), 110, 110, "raised"),
        (1, "web", day(10), 9000, None, "cleared"),
    ]
    check(
        gate.restated_gate_verdicts,
        build_series_rows([*COUNTERS_WITH_SPIKE, 9000]),
        expected,
        activity_changes=changes,
    )


def test_requested_rows_counts_valid_requests_covering_each_row(check):
    request_specs = [
        (5, "k_means", "1"),
        (6, "k_means", "2"),
        (7, "k_means", "2"),
        (1, "other", "9"),
    ]
    request_rows = [
        (request_id, NOON, model, 1, window)
        for request_id, model, window in request_specs
    ]
    start = date(2024, 6, 27)
    expected = [(1, "web", day(1, start), 2, 2, 6), (1, "web", day(2, start), 3, 3, 5)]
    check(
        requests.requested_rows,
        build_series_rows([1, 2, 3], start=start),
        expected,
        anomaly_requests=request_rows,
    )
