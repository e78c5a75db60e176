"""Assertions for the invariants of the isolation forest and k-means detectors."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.support import brute_force

# Brute-force forests on longer series would take minutes.
MAX_DAYS_FOR_BRUTE_FORCE = 90


def assert_scores_close(pairs, worst=0.1, typical=0.04):
    """Assert all ``(score, expected)`` pairs agree within ``worst``, and 99% within ``typical``."""
    errors = np.array([abs(score - expected) for score, expected in pairs])
    assert len(errors)
    assert errors.max() < worst
    assert (errors < typical).mean() >= 0.99


def assert_forest_predictions(result, counters_by_series):
    """Check the dates, threshold, gate and anomaly flags of each series in a full forest result."""
    assert result.keys() == counters_by_series.keys()
    gate_predicates = brute_force.build_gate_predicates(counters_by_series)
    for key, rows in result.items():
        filled_series = brute_force.filled(counters_by_series[key])
        assert [(row["activity_date"], row["counter"]) for row in rows] == list(
            filled_series.items()
        )
        scores = np.array([row["score"] for row in rows])
        (threshold,) = {row["score_threshold"] for row in rows}
        assert threshold == pytest.approx(scores.mean() + 2 * scores.std(), abs=1e-9)
        passes_gate = {
            counter: gate_predicates[key[0]](counter)
            for counter in set(filled_series.values())
        }
        scores_vary = scores.min() < scores.max()
        for row in rows:
            assert 0 < row["score"] <= 1
            assert row["is_filled"] == (
                row["activity_date"] not in counters_by_series[key]
            )
            assert row["passes_gate"] == passes_gate[row["counter"]]
            is_outlier = scores_vary and row["score"] > threshold
            assert row["is_anomaly"] == (row["passes_gate"] and is_outlier)


def assert_forest_scores(result):
    """Check the scores of the shorter series against the brute-force isolation forest."""
    pairs = []
    for rows in result.values():
        if len(rows) <= MAX_DAYS_FOR_BRUTE_FORCE:
            points = brute_force.build_forest_features(row["counter"] for row in rows)
            pairs += zip(
                (row["score"] for row in rows),
                brute_force.compute_expected_scores(points),
            )
    assert_scores_close(pairs)


def assert_rare_clusters(rows, size="cluster_size", flag="is_anomaly"):
    """Check the cluster sizes, size threshold and anomaly flags of a single model's rows."""
    cluster_sizes = Counter(row["cluster_id"] for row in rows)
    sorted_sizes = sorted(cluster_sizes.values())
    min_rank = max(1, len(cluster_sizes) // 5)
    max_rank = math.ceil(len(cluster_sizes) * 3 / 10)
    (threshold,) = {row["size_threshold"] for row in rows}
    assert threshold in sorted_sizes[min_rank - 1 : max_rank]
    for row in rows:
        assert row[size] == cluster_sizes[row["cluster_id"]]
        assert row[flag] == (row[size] < threshold)


def assert_valid_cluster_models(models, size="cluster_size", settled=0.98):
    """Check each model's rows, then check fit quality at each model's maximum k."""
    fits = []
    for rows in models:
        assert_rare_clusters(rows, size)
        labels = [row["cluster_id"] for row in rows]
        fits.append(
            (brute_force.build_kmeans_features(rows), labels, min(len(rows), 20))
        )
    assert_fit_quality(fits, settled)


def assert_fit_quality(fits, settled=0.98):
    """Check that ``(points, labels, k)`` fits converge and match or beat an equal-size split."""
    num_nearest = num_points = num_good_fits = 0
    for points, labels, k in fits:
        assert len(set(labels)) <= k
        centroids = brute_force.compute_centroids(points, labels)
        num_nearest += brute_force.count_nearest_assignments(points, labels, centroids)
        num_points += len(points)
        error = brute_force.squared_error(points, labels)
        num_good_fits += (
            error <= brute_force.compute_equal_split_error(points, k) + 1e-6
        )
    assert num_nearest >= settled * num_points
    assert num_good_fits >= 0.9 * len(fits)
