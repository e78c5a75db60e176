"""Slow reference implementations of the models and statistics, derived from their definitions."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import numpy as np

from tests.support.comparing import group_by_series, run_sql


def load_counters(data_dir):
    """Load the non-null counters of each series as ``{series: {date: counter}}``."""
    rows = run_sql("SELECT * FROM daily_activities WHERE counter IS NOT NULL", data_dir)
    return {
        key: {row["activity_date"]: row["counter"] for row in series_rows}
        for key, series_rows in group_by_series(rows).items()
    }


def filter_date_range(counters_by_series, first=None, last=None):
    """Filter each series to an inclusive date range, dropping series that become empty."""
    filtered = {
        key: {
            day: value
            for day, value in days.items()
            if (first or day) <= day <= (last or day)
        }
        for key, days in counters_by_series.items()
    }
    return {key: days for key, days in filtered.items() if days}


def filled(days):
    """Return the series with missing dates filled with zero."""
    start_date = min(days)
    dates = (
        start_date + timedelta(days=offset)
        for offset in range((max(days) - start_date).days + 1)
    )
    return {day: days.get(day, 0) for day in dates}


def build_forest_features(values):
    """Pair each counter with its ratio to the mean of up to seven preceding values."""
    values, points = list(values), []
    for index, value in enumerate(values):
        window = values[max(0, index - 7) : index]
        points.append(
            (value, value / (sum(window) / len(window)) if sum(window) else 0.0)
        )
    return points


def build_gate_predicates(counters_by_series):
    """Build a predicate per activity for counters over two standard deviations from its mean."""

    def build_predicate(activity_id):
        values = [
            v
            for key, days in counters_by_series.items()
            if key[0] == activity_id
            for v in days.values()
        ]
        mean = Fraction(sum(values), len(values))
        variance = Fraction(sum(value**2 for value in values), len(values)) - mean**2
        return lambda counter: (counter - mean) ** 2 > 4 * variance

    return {
        activity_id: build_predicate(activity_id)
        for activity_id in {key[0] for key in counters_by_series}
    }


def average_path_length(num_points):
    """Return the average path length of an isolation tree with ``num_points`` points."""
    if num_points <= 2:
        return max(num_points - 1, 0)
    return (
        2 * (math.log(num_points - 1) + 0.5772156649)
        - 2 * (num_points - 1) / num_points
    )


def compute_expected_scores(
    training_points, query_points=None, trees=600, sample_size=None, max_depth=None
):
    """Estimate isolation forest scores by averaging over many recursively built trees."""
    query_points = training_points if query_points is None else query_points
    sample_size = sample_size or math.floor(
        Fraction(9, 10) * len(training_points) + Fraction(1, 2)
    )
    max_depth = max_depth or math.floor(math.log2(len(training_points)))
    rng = random.Random(1)
    path_length_sums = Counter()

    def split_node(sample, node_queries, depth):
        ranges = [
            (axis, min(values), max(values)) for axis, values in enumerate(zip(*sample))
        ]
        splittable_ranges = [
            (axis, low, high) for axis, low, high in ranges if low < high
        ]
        if depth == max_depth or not splittable_ranges:
            path_length_sums.update(
                dict.fromkeys(node_queries, depth + average_path_length(len(sample)))
            )
        elif node_queries:
            axis, low, high = rng.choice(splittable_ranges)
            split_value = rng.uniform(low, high)
            for is_left in (True, False):
                subsets = (
                    [p for p in points if (p[axis] < split_value) == is_left]
                    for points in (sample, node_queries)
                )
                split_node(*subsets, depth + 1)

    for _ in range(trees):
        split_node(rng.sample(training_points, sample_size), set(query_points), 0)
    normalizer = average_path_length(sample_size) * trees
    return np.array(
        [
            2 ** -(path_length_sums[point] / normalizer) if normalizer else 0.5
            for point in query_points
        ]
    )


def extract_calendar_features(day):
    """Return the ISO weekday, day of month, month, quarter and year of a date."""
    return day.isoweekday(), day.day, day.month, (day.month + 2) // 3, day.year


def build_kmeans_features(rows, training_rows=None):
    """Build feature vectors, taking one-hot categories from ``training_rows`` or else ``rows``."""
    columns = zip(
        *(
            extract_calendar_features(row["activity_date"])
            for row in training_rows or rows
        )
    )
    vocabularies = []
    for counts in map(Counter, columns):
        vocabularies.append(
            sorted(counts, key=lambda value: (-counts[value], str(value)))[:-1]
        )

    def encode_row(row):
        pairs = zip(extract_calendar_features(row["activity_date"]), vocabularies)
        return [
            row["counter"],
            *(
                value == category
                for value, vocabulary in pairs
                for category in vocabulary
            ),
        ]

    return np.array([encode_row(row) for row in rows], float)


def compute_centroids(points, labels):
    """Return the centroid of each cluster, keyed by label."""
    labels = np.asarray(labels)
    return {
        label: points[labels == label].mean(axis=0) for label in set(labels.tolist())
    }


def squared_error(points, labels):
    """Return the within-cluster sum of squared errors (SSE)."""
    centroids = compute_centroids(points, labels)
    return sum(
        ((point - centroids[label]) ** 2).sum() for point, label in zip(points, labels)
    )


def count_nearest_assignments(points, labels, centroids):
    """Count the points that are assigned to their nearest centroid, including ties."""
    assigned_distances = ((points - [centroids[label] for label in labels]) ** 2).sum(
        axis=1
    )
    min_distances = np.min(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    return int((assigned_distances <= min_distances * (1 + 1e-9) + 1e-6).sum())


def compute_equal_split_error(points, k):
    """Return the SSE of splitting the points, stably sorted by counter, into k equal-size bins."""
    bins = np.array_split(points[np.argsort(points[:, 0], kind="stable")], k)
    return sum(
        ((bin_points - bin_points.mean(axis=0)) ** 2).sum() for bin_points in bins
    )


def silhouette(points, labels):
    """Compute the silhouette score from all pairwise squared Euclidean distances."""
    labels, total = np.asarray(labels), 0.0
    for point, label in zip(points, labels):
        distances, num_peers = ((points - point) ** 2).sum(axis=1), (
            labels == label
        ).sum() - 1
        if num_peers:
            intra_distance = distances[labels == label].sum() / num_peers
            inter_distance = min(
                distances[labels == other_label].mean()
                for other_label in set(labels) - {label}
            )
            total += (inter_distance - intra_distance) / max(
                intra_distance, inter_distance
            )
    return total / len(labels)


def compute_reference_kmeans_error(points, k, seed):
    """Return the SSE of a single run of standard k-means++."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    while (
        len(centroids) < k
        and (min_distances := squared_distances(centroids).min(axis=1)).any()
    ):
        centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
    for _ in range(50):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = list(compute_centroids(points, labels).values())
    return squared_error(points, labels)
