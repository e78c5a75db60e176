"""Tests for the k-means detector and its downstream jobs."""

import calendar
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch.functions.dates import CALENDAR_FIELDS
from tallywatch.operators import kmeans, pooled_kmeans
from tallywatch.operators.kmeans import KMeansParams
from tallywatch.operators.kmeans_models import assign_days, fit_kmeans_models
from tallywatch.operators.series_shapes import series_shape_clusters
from tallywatch.plans import kmeans as jobs
from tallywatch.sources.tables import read_counters
from tests.support import brute_force, laws
from tests.support.building import create_counter_df, day, build_series_rows
from tests.support.comparing import group_by_series, group_by_keys, collect_records


def get_daily_counters(rows_by_series):
    return {
        key: {row["activity_date"]: row["counter"] for row in rows}
        for key, rows in rows_by_series.items()
    }


def test_every_stored_day_is_assigned_to_valid_cluster(kmeans_days, stored):
    assert get_daily_counters(kmeans_days) == stored
    laws.assert_valid_cluster_models(kmeans_days.values())
    for rows in kmeans_days.values():
        if len(rows) <= 20:
            assert {row["cluster_size"] for row in rows} == {1}
        for row in rows:
            fields = tuple(row[name] for name in CALENDAR_FIELDS)
            assert fields == brute_force.extract_calendar_features(row["activity_date"])
            assert row["date_epoch"] == calendar.timegm(
                row["activity_date"].timetuple()
            )


def test_injected_spike_is_assigned_to_rare_cluster(spark):
    values = np.random.default_rng(0).integers(900, 1100, 400).tolist()
    values[123] = 5000
    flagged_df = kmeans.kmeans_anomalies(
        create_counter_df(spark, build_series_rows(values))
    ).filter("is_anomaly")
    assert day(123) in {row["activity_date"] for row in collect_records(flagged_df)}


def test_results_are_independent_of_row_order_partitioning_and_other_series(
    spark, hostile_dir, configure
):
    counters = read_counters(spark, hostile_dir)
    expected = group_by_series(
        kmeans.kmeans_anomalies(counters).filter("scenario = 'web'")
    )
    configure("spark.sql.shuffle.partitions", "3")
    web_df = counters.filter("scenario = 'web'").orderBy("counter").repartition(5)
    assert group_by_series(kmeans.kmeans_anomalies(web_df)) == expected


@pytest.mark.parametrize(("percentile", "expected"), [(20, 4), (25, 5)])
def test_size_threshold_with_twenty_clusters(spark, percentile, expected):
    sizes = F.lit([0, *range(20, 0, -1)])
    threshold = kmeans.size_threshold(sizes, KMeansParams(rare_percentile=percentile))
    assert spark.range(1).select(threshold).first()[0] == expected


@pytest.mark.parametrize(
    "settings", [{"max_clusters": 1}, {"k_policy": "x"}, {"fields": ("x",)}]
)
def test_rejects_invalid_params(settings):
    with pytest.raises(ValueError):
        KMeansParams(**settings)


def test_daily_run_clusters_only_lookback_window(spark, data_dir, stored):
    result = group_by_series(jobs.kmeans_anomalies_recent(spark, data_dir))
    assert get_daily_counters(result) == brute_force.filter_date_range(
        stored, date(2024, 4, 1)
    )
    laws.assert_valid_cluster_models(result.values())


def test_report_lists_flagged_days(spark, data_dir, kmeans_days):
    template = (
        "counter={counter}, activityId={activity_id}, scenario={scenario}, date={date_epoch}, "
        "dayOfWeek={day_of_week}, dayOfMonth={day_of_month}, monthOfYear={month_of_year}, "
        "quarterOfYear={quarter_of_year}, year={calendar_year}"
    )
    report = group_by_series(jobs.kmeans_anomaly_report(spark, data_dir))
    assert report.keys() == kmeans_days.keys()
    for key, (row,) in report.items():
        lines = [
            template.format(**record)
            for record in kmeans_days[key]
            if record["is_anomaly"]
        ]
        assert (row["anomaly_count"], row["body"]) == (len(lines), "<br>".join(lines))


def test_cluster_centers_match_detector_assignments(spark, data_dir, kmeans_days):
    result = group_by_series(jobs.cluster_centers(spark, data_dir))
    assert result.keys() == kmeans_days.keys()
    for key, clusters in result.items():
        rows = kmeans_days[key]
        points = brute_force.build_kmeans_features(rows)
        labels = np.array([row["cluster_id"] for row in rows])
        centers = {
            cluster["cluster_id"]: np.array(cluster["center"]) for cluster in clusters
        }
        assert brute_force.count_nearest_assignments(points, labels, centers) == len(
            rows
        )
        for cluster in clusters:
            members = points[labels == cluster["cluster_id"]]
            squared_error = ((members - cluster["center"]) ** 2).sum()
            assert cluster["cluster_size"] == len(members) > 0
            assert cluster["squared_error"] == pytest.approx(squared_error)
            assert cluster["is_rare"] == (len(members) < rows[0]["size_threshold"])


def test_sweep_evaluates_every_k_and_detector_uses_best_k(spark, data_dir, kmeans_days):
    sweeps = group_by_series(jobs.k_sweep(spark, data_dir))
    best_k_result = group_by_series(jobs.kmeans_anomalies_best_k(spark, data_dir))
    assert get_daily_counters(best_k_result) == get_daily_counters(kmeans_days)
    all_fits, best_fits = [], []
    for key, rows in best_k_result.items():
        laws.assert_rare_clusters(rows)
        fits = sorted(sweeps.get(key, []), key=lambda fit: fit["k"])
        assert [fit["k"] for fit in fits] == list(range(2, min(len(rows), 20) + 1))
        if not fits:
            assert (rows[0]["best_k"], rows[0]["silhouette"]) == (1, None)
            continue
        points = brute_force.build_kmeans_features(rows)
        best = max(fits, key=lambda fit: fit["silhouette"])
        for fit in fits:
            labels = fit["assignments"]
            assert set(labels) <= set(range(fit["k"]))
            assert fit["squared_error"] == pytest.approx(
                brute_force.squared_error(points, labels)
            )
            assert (
                abs(fit["silhouette"] - brute_force.silhouette(points, labels)) < 1e-9
            )
            assert fit["is_best"] == (fit is best)
        assert [row["cluster_id"] for row in rows] == best["assignments"]
        assert {(r["best_k"], r["silhouette"]) for r in rows} == {
            (best["k"], best["silhouette"])
        }
        all_fits += [(points, fit["assignments"], fit["k"]) for fit in fits]
        best_fits.append((points, best["assignments"], best["k"]))
    laws.assert_fit_quality(all_fits)
    laws.assert_fit_quality(best_fits)


def test_model_assigns_clusters_with_its_training_fields(spark, hostile_dir):
    counters = read_counters(spark, hostile_dir)
    params = KMeansParams(max_clusters=6, fields=("month_of_year", "day_of_week"))
    assigned_df = assign_days(counters, fit_kmeans_models(counters, params))
    assert group_by_series(assigned_df) == group_by_series(
        kmeans.kmeans_anomalies(counters, params)
    )


def test_new_days_are_assigned_to_clusters_fitted_on_training_days(
    spark, data_dir, stored
):
    result = group_by_series(jobs.kmeans_assign_new_days(spark, data_dir))
    assert get_daily_counters(result) == stored
    training_sets = []
    nearest_count = 0
    new_day_count = 0
    for rows in result.values():
        assert all(
            row["is_new"] == (row["activity_date"] > date(2024, 5, 31)) for row in rows
        )
        train_rows, new_rows = (
            [row for row in rows if row["is_new"] == flag] for flag in (False, True)
        )
        if not train_rows:
            assert {tuple(row.values())[-4:] for row in rows} == {
                (None, None, None, False)
            }
            continue
        training_sets.append(train_rows)
        labels = [row["cluster_id"] for row in train_rows]
        sizes = Counter(labels)
        threshold = train_rows[0]["size_threshold"]
        centroids = brute_force.compute_centroids(
            brute_force.build_kmeans_features(train_rows), labels
        )
        for row in new_rows:
            assert row["train_size"] == sizes[row["cluster_id"]] > 0
            assert row["is_anomaly"] == (row["train_size"] < threshold)
            point = brute_force.build_kmeans_features([row], train_rows)
            nearest_count += brute_force.count_nearest_assignments(
                point, [row["cluster_id"]], centroids
            )
        new_day_count += len(new_rows)
    laws.assert_valid_cluster_models(training_sets, size="train_size")
    assert nearest_count >= 0.98 * new_day_count > 0


def test_pooled_models_match_between_single_task_and_distributed_fits(
    spark, data_dir, stored
):
    result = jobs.activity_kmeans(spark, data_dir).toArrow()
    assert get_daily_counters(group_by_series(result)) == stored
    assert result.num_rows == sum(map(len, stored.values()))
    laws.assert_valid_cluster_models(
        group_by_keys(result, "activity_id").values(), settled=0.95
    )
    distributed_df = pooled_kmeans.activity_kmeans(
        read_counters(spark, data_dir), max_rows_per_task=5
    )
    assert group_by_series(distributed_df) == group_by_series(result)


def test_distributed_fit_of_large_activity_matches_single_task_fit(spark):
    rng = np.random.default_rng(0)
    rows = [
        row
        for index in range(60)
        for row in build_series_rows(
            rng.poisson(3 + 40 * (index % 3), 200).tolist(), scenario=str(index)
        )
    ]
    counters = create_counter_df(spark, [*rows, (1, "0", day(200), 2**31 - 1)])
    single_task, distributed = (
        pooled_kmeans.activity_kmeans(df, max_rows_per_task=limit).toArrow()
        for df, limit in [(counters, 10**6), (counters.repartition(7), 1000)]
    )
    assert group_by_series(single_task) == group_by_series(distributed)
    assert group_by_series(single_task)[1, "0"][-1]["is_anomaly"]
    laws.assert_valid_cluster_models(
        group_by_keys(single_task, "activity_id").values(), settled=0.95
    )


def assert_shape_cluster_quality(rows):
    laws.assert_rare_clusters(rows, flag="is_rare")
    points = np.array([row["profile"] for row in rows])
    labels = [r["cluster_id"] for r in rows]
    centroids = brute_force.compute_centroids(points, labels)
    assert brute_force.count_nearest_assignments(
        points, labels, centroids
    ) >= 0.95 * len(rows)
    best_error = min(
        brute_force.compute_reference_kmeans_error(points, 20, seed)
        for seed in range(10)
    )
    assert brute_force.squared_error(points, labels) <= 2 * best_error + 1e-12


def test_profile_clustering_at_scale_is_accurate_and_independent_of_partitioning(
    spark, configure
):
    counters = spark.range(12_000 * 28).selectExpr(
        "id div 28 AS activity_id",
        "'web' AS scenario",
        "date_from_unix_date(int(id % 28)) AS activity_date",
        "int(pmod(hash(id), 20) + if(id % 7 = id div 28 % 9, 10 * (id div 28 % 4), 5)) AS counter",
    )
    baseline = series_shape_clusters(counters).toArrow()
    assert baseline.num_rows == 12_000
    assert_shape_cluster_quality(collect_records(baseline))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "5")
    assert group_by_series(
        series_shape_clusters(counters.repartition(3))
    ) == group_by_series(baseline)


def test_series_are_clustered_by_weekly_profile(spark, data_dir, stored):
    expected = {}
    for key, days in stored.items():
        days = brute_force.filled(days)
        if len(days) >= 28:
            weekday_means = [
                np.mean([v for d, v in days.items() if d.weekday() == n])
                for n in range(7)
            ]
            if min(weekday_means) >= 0 and max(weekday_means) > 0:
                expected[key] = pytest.approx(list(weekday_means / sum(weekday_means)))
    rows = collect_records(jobs.series_shape_clusters(spark, data_dir))
    assert {
        (row["activity_id"], row["scenario"]): row["profile"] for row in rows
    } == expected
    assert_shape_cluster_quality(rows)
