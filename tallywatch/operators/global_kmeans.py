"""Fit one k-means model on a whole table, with results that are independent of partitioning.

Multiple restarts share each pass over the data, and the best one is kept; a single MLlib fit
depends on the partitioning and can have more than twice the error. Initial centers are sampled
from all points with k-means++, seeded by each point's key. Sums use fixed-point arithmetic.
Only centers and sums are collected to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.moments import EXACT_DECIMAL_TYPE

NUM_RESTARTS = 8
# Coordinates are in [0, 1] and are summed as integer multiples of 1 / _FIXED_POINT_SCALE.
_FIXED_POINT_SCALE = 2**40


def fit_global_kmeans(
    points: DataFrame, max_clusters: int, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centers and cluster sizes for rows of ``point`` and ``ticket`` (the key's hash)."""
    means = _sample_initial_centers(points, max_clusters)
    if not means.size:
        return np.zeros((0, 0)), np.zeros(0, np.int64)
    for _ in range(max_iterations + 1):
        centers = means
        sizes, means = _compute_cluster_stats(points, centers)
        if np.array_equal(means, centers):
            break
    # Squared error is the total minus the between-cluster sum of squares, so maximize the latter.
    offsets = means - np.average(means[0], axis=0, weights=sizes[0])
    best_restart = (sizes * (offsets**2).sum(axis=2)).sum(axis=1).argmax()
    return centers[best_restart], sizes[best_restart]


def nearest_center(point: Column | str, centers: np.ndarray) -> Column:
    """Return the index of the nearest center, breaking ties by lowest index."""

    @F.arrow_udf("int")
    def assign_clusters(points: pa.Array) -> pa.Array:
        return pa.array(
            _squared_distances(_to_matrix(points), centers).argmin(axis=0), pa.int32()
        )

    return assign_clusters(point)


def _sample_initial_centers(points: DataFrame, max_clusters: int) -> np.ndarray:
    """Sample distinct initial centers, shaped (restart, cluster, axis), one per restart per pass.

    Each point draws an exponential variate whose rate is its squared distance to the nearest chosen
    center. Taking the smallest variate (highest priority) gives exactly the k-means++ probabilities.
    """
    initial_centers = [[] for _ in range(NUM_RESTARTS)]

    def sample_candidate(restart: int, matrix: np.ndarray, seeds: np.ndarray) -> dict:
        chosen_centers = np.array(initial_centers[restart])
        weights = (
            _squared_distances(matrix, chosen_centers).min(axis=0)
            if len(chosen_centers)
            else 1.0
        )
        priorities = weights / -np.log(
            _draw_uniform(seeds, len(chosen_centers) * NUM_RESTARTS + restart)
        )
        return {
            "restart": [restart],
            "speed": [priorities.max()],
            "point": [matrix[priorities.argmax()]],
        }

    for _ in range(max_clusters):
        candidates = _map_batches_per_restart(
            points, sample_candidate, "restart long, speed double, point array<double>"
        )
        top_candidate = F.max(F.struct("speed", "point"))["point"]
        new_centers = (
            candidates.filter("speed > 0")
            .groupBy("restart")
            .agg(top_candidate)
            .collect()
        )
        if not new_centers:
            break
        for restart, point in new_centers:
            initial_centers[restart].append(point)
    return np.array(initial_centers)


def _compute_cluster_stats(
    points: DataFrame, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size and mean of each cluster. An empty cluster keeps its current center."""

    def compute_partial_sums(restart: int, matrix: np.ndarray, _: np.ndarray) -> dict:
        labels = _squared_distances(matrix, centers[restart]).argmin(axis=0)
        clusters, sizes = np.unique(labels, return_counts=True)
        fixed_point = np.rint(matrix * _FIXED_POINT_SCALE).astype(np.int64)
        sums = [fixed_point[labels == cluster].sum(axis=0) for cluster in clusters]
        return {
            "restart": [restart] * len(sums),
            "cluster": clusters,
            "size": sizes,
            "sum": sums,
        }

    schema = "restart long, cluster long, size long, sum array<long>"
    totals = F.array(
        *(
            F.sum(F.col("sum")[axis].cast(EXACT_DECIMAL_TYPE))
            for axis in range(centers.shape[2])
        )
    )
    clusters = _map_batches_per_restart(points, compute_partial_sums, schema).groupBy(
        "restart", "cluster"
    )
    sizes = np.zeros(centers.shape[:2], np.int64)
    means = centers.copy()
    for restart, cluster, size, sums in clusters.agg(F.sum("size"), totals).collect():
        sizes[restart, cluster] = size
        means[restart, cluster] = [
            int(total) / (size * _FIXED_POINT_SCALE) for total in sums
        ]
    return sizes, means


def _map_batches_per_restart(
    points: DataFrame,
    summarize: Callable[[int, np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["point"])
            seeds = batch["ticket"].to_numpy()
            for restart in range(NUM_RESTARTS):
                yield pa.record_batch(summarize(restart, matrix, seeds))

    return points.mapInArrow(process_batches, schema)


def _draw_uniform(seeds: np.ndarray, draw_index: int) -> np.ndarray:
    """Return value ``draw_index`` of each seed's SplitMix64 sequence, strictly between 0 and 1."""
    state = seeds.astype(np.uint64) + np.uint64(
        (draw_index + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state = (state ^ state >> np.uint64(shift)) * np.uint64(multiplier)
    return ((state >> np.uint64(12)) + 0.5) / 2**52


def _squared_distances(matrix: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared distances as (center, point), summed axis by axis so rounding is batch-independent."""
    return sum(
        (values - center[:, None]) ** 2 for values, center in zip(matrix.T, centers.T)
    )


def _to_matrix(points: pa.Array) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), -1)
