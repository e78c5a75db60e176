"""Lloyd's k-means with greedy k-means++ initialization (Arthur and Vassilvitskii, 2007).

Points and centers are stored as rows. The first feature is the raw counter and may be very large;
all other features are between 0 and 1.
"""

import itertools
from typing import NamedTuple

import numpy as np

# Number of candidates sampled for each initial center; the best one is kept.
INIT_CANDIDATES = 3
# Sums of a few multiples of 1 / QUANTIZATION_SCALE are exact in floating point.
QUANTIZATION_SCALE = 2.0**48
# Maximum number of distances held in memory at once during a sweep over k.
MAX_SWEEP_DISTANCES = 400_000
# Minimum number of distances at which deduplicating centers shared by several fits pays off.
SHARED_DISTANCES_THRESHOLD = 6_000
# Generous upper bound on the silhouette error caused by rounding the means of 32-bit counters.
SILHOUETTE_TOLERANCE = 1e-3
# Series of similar length are initialized in batches of up to this many points.
POINTS_PER_GROUP = 4_000


class Clustering(NamedTuple):
    """The fit for one ``k``: cluster labels, non-empty centers and optional quality metrics."""

    k: int
    labels: np.ndarray
    centers: np.ndarray
    squared_error: float | None = None
    silhouette: float | None = None


def fit(points, max_clusters, max_iterations, rng) -> Clustering:
    """Fit k-means with ``k = min(len(points), max_clusters)``."""
    initial_centers = start(points, np.ones(len(points)), max_clusters, rng)
    return Clustering(
        min(len(points), max_clusters),
        *run_lloyd(points, initial_centers, max_iterations),
    )


def fit_many(series, max_clusters, max_iterations, rngs) -> list[Clustering]:
    """Batched ``fit`` for series from ``build_feature_matrix``, each with its own RNG."""
    indices_to_init = [
        i for i, points in enumerate(series) if len(points) > max_clusters
    ]
    initial_centers = _init_centers_for_series(
        series, indices_to_init, max_clusters, rngs
    )
    fits = []
    for i, points in enumerate(series):
        result = run_lloyd(points, initial_centers.get(i, points), max_iterations)
        fits.append(Clustering(min(len(points), max_clusters), *result))
    return fits


def start(points, weights, max_clusters, rng) -> np.ndarray:
    """Return initial centers, using every point if there are at most ``max_clusters``."""
    if len(points) <= max_clusters:
        return points
    return init_centers(points, weights, max_clusters, rng)


def sweep_k(points, max_clusters, max_iterations, rng) -> list[Clustering]:
    """Fit and evaluate every k from 2 to the largest feasible. Points must be integer-valued."""
    initial_centers = init_centers(
        points, np.ones(len(points)), min(len(points), max_clusters), rng
    )
    return _sweep_from_centers(points, initial_centers, max_iterations, np.inf)


def fit_best(series, max_clusters, max_iterations, rngs) -> list[Clustering]:
    """Return each series' best ``sweep_k`` fit by silhouette, or one cluster for a single point."""
    initial_centers = _init_centers_for_series(
        series, range(len(series)), max_clusters, rngs
    )
    best_fits = []
    for i, (points, rng) in enumerate(zip(series, rngs)):
        tolerance = (
            SILHOUETTE_TOLERANCE if np.abs(points[:, 0]).max() <= 2**31 else np.inf
        )
        fits = _sweep_from_centers(
            points, initial_centers[i], max_iterations, tolerance
        )
        scored_fits = [
            clustering for clustering in fits if clustering.silhouette is not None
        ]
        best_fits.append(
            max(
                scored_fits or [fit(points, 1, 1, rng)],
                key=lambda clustering: clustering.silhouette,
            )
        )
    return best_fits


def build_feature_matrix(counters, calendar, vocabulary) -> np.ndarray:
    """Stack the counter with one-hot calendar features, dropping each field's last category."""
    one_hot_blocks = [
        categories[:-1, None] == values
        for values, categories in zip(calendar, vocabulary)
    ]
    return np.concatenate([counters[None], *one_hot_blocks], dtype=float).T


def distances(points, centers) -> np.ndarray:
    """Return squared Euclidean distances with shape ``(centers, points)``."""
    return np.maximum(_relative_distances(points, centers) + _squared_norms(points), 0)


def assign_clusters(points, centers) -> np.ndarray:
    """Return the index of each point's nearest center, breaking ties by lowest index."""
    return _relative_distances(points, centers).argmin(axis=0)


def cluster_sums(points, labels, k) -> np.ndarray:
    """Return the vector sum of the points in each of the ``k`` clusters."""
    return (labels == np.arange(k)[:, None]).astype(float) @ points


def init_centers(points, weights, k, rng) -> np.ndarray:
    """Pick up to ``k`` distinct k-means++ centers. Any prefix initializes a smaller ``k``."""
    norms, min_dists, (factors, center_norms) = (
        _squared_norms(points),
        np.inf,
        _center_terms(points),
    )
    counters = points[:, 0]
    calendar_features = points[:, 1:].T
    center_idx, cum_weights = [], weights.cumsum()
    for draws in rng.random((k, INIT_CANDIDATES)):
        candidates = cum_weights.searchsorted(draws * cum_weights[-1], side="right")
        candidate_dists = counters - counters.take(candidates)[:, None]
        candidate_dists *= candidate_dists
        candidate_dists += factors.take(candidates, axis=0) @ calendar_features
        candidate_dists += center_norms.take(candidates, axis=0)
        candidate_dists = np.minimum(candidate_dists + norms, min_dists)
        best = (candidate_dists @ weights).argmin()
        center_idx.append(candidates[best])
        min_dists = np.abs(candidate_dists[best])
        cum_weights = (weights * min_dists).cumsum()
        if cum_weights[-1] == 0:
            break
    return points[center_idx]


def run_lloyd(points, centers, max_iterations) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd iterations; return the cluster labels and the non-empty centers."""
    previous_labels = None
    for iteration in itertools.count():
        labels = assign_clusters(points, centers)
        sizes = np.bincount(labels, minlength=len(centers))
        if np.count_nonzero(sizes) < len(sizes):
            non_empty = sizes > 0
            labels = (non_empty.cumsum() - 1)[labels]
            centers = centers[non_empty]
            sizes = sizes[non_empty]
        if iteration == max_iterations or labels.tobytes() == previous_labels:
            return labels.astype(np.int32), centers
        centers = cluster_sums(points, labels, len(sizes)) / sizes[:, None]
        previous_labels = labels.tobytes()


def evaluate_clustering(points, labels) -> tuple[float, float | None]:
    """Return the squared error and the silhouette score (Rousseeuw, 1987) on squared distances.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance, so no pairwise distances are needed.
    """
    sums = cluster_sums(points[:, 1:], labels, labels.max() + 1)
    return _rate(points, labels, sums, _squared_norms(points))


def _has_exact_distance_sums(points) -> bool:
    """Check whether sums of distances between the points are exact, and thus order-independent."""
    counters = points[:, 0]
    max_sum = (np.ptp(counters) ** 2 + points.shape[1]) * len(points)
    return max_sum < 2**52 and (counters == np.rint(counters)).all()


def _init_centers_for_series(series, indices, k, rngs) -> dict[int, np.ndarray]:
    """Run ``init_centers`` for the series at ``indices``, batching them where possible."""
    initial_centers, groups = {}, []
    for index in sorted(indices, key=lambda i: len(series[i])):
        points, size = series[index], len(series[index])
        if not _has_exact_distance_sums(points):
            initial_centers[index] = init_centers(
                points, np.ones(size), min(size, k), rngs[index]
            )
        elif groups and (len(groups[-1]) + 1) * size <= POINTS_PER_GROUP:
            groups[-1].append(index)
        else:
            groups.append([index])
    for group in groups:
        group_series = [series[i] for i in group]
        group_rngs = [rngs[i] for i in group]
        initial_centers.update(
            zip(group, _init_centers_batched(group_series, k, group_rngs))
        )
    return initial_centers


def _init_centers_batched(series, k, rngs) -> list[np.ndarray]:
    """Batched ``init_centers`` for unweighted series, padded with points that are never sampled."""
    size, width = np.max([points.shape for points in series], axis=0)
    counters, min_dists = np.zeros((2, len(series), size))
    bits = np.zeros((len(series), size, -(-width // 64) * 64), bool)
    for i, points in enumerate(series):
        counters[i, : len(points)], min_dists[i, : len(points)] = points[:, 0], np.inf
        bits[i, : len(points), 1 : points.shape[1]] = points[:, 1:]
    # The squared distance between binary vectors equals their Hamming distance.
    words = np.packbits(bits, axis=2).view(np.uint64).transpose(2, 0, 1).copy()
    series_idx, center_idx, num_centers, cum_weights = (
        np.arange(len(series)),
        [],
        0,
        (min_dists > 0).cumsum(axis=1),
    )
    for draws in np.stack([rng.random((k, INIT_CANDIDATES)) for rng in rngs], axis=1):
        num_centers = num_centers + (cum_weights[:, -1] > 0)
        candidates = (
            cum_weights[:, None] > (draws * cum_weights[:, -1:])[..., None]
        ).argmax(axis=2)
        flat_idx = (candidates + series_idx[:, None] * size)[..., None]
        candidate_dists = counters[:, None] - counters.take(flat_idx)
        candidate_dists *= candidate_dists
        for word in words:
            candidate_dists += np.bitwise_count(word[:, None] ^ word.take(flat_idx))
        np.minimum(candidate_dists, min_dists[:, None], out=candidate_dists)
        best = candidate_dists.sum(axis=2).argmin(axis=1)
        center_idx.append(candidates[series_idx, best])
        min_dists = candidate_dists[series_idx, best]
        cum_weights = min_dists.cumsum(axis=1)
    return [
        points[indices[:count]]
        for points, indices, count in zip(series, np.transpose(center_idx), num_centers)
    ]


def _sweep_from_centers(
    points, initial_centers, max_iterations, tolerance
) -> list[Clustering]:
    """Fit and evaluate every k; return at least those within ``tolerance`` of the best score."""
    ks = np.arange(2, len(initial_centers) + 1)
    batch_size = max(1, MAX_SWEEP_DISTANCES // (len(initial_centers) * len(points)))
    fits, norms = [], _squared_norms(points)
    for offset in range(0, len(ks), batch_size):
        batch_ks = ks[offset : offset + batch_size]
        assignments, centers, sums, sizes, dists = _run_lloyd_on_prefixes(
            points, initial_centers[: batch_ks[-1]], batch_ks, max_iterations
        )
        scores = _approximate_silhouettes(assignments, sizes, dists, norms, batch_ks)
        ends = batch_ks.cumsum()
        for i in np.flatnonzero(scores >= scores.max() - tolerance):
            k = int(batch_ks[i])
            non_empty_ids = ends[i] - k + sizes[ends[i] - k : ends[i]].nonzero()[0]
            label_map = np.empty(len(sizes), np.int32)
            label_map[non_empty_ids] = np.arange(len(non_empty_ids))
            labels = label_map.take(assignments[i])
            metrics = _rate(
                points, labels, sums.take(non_empty_ids, axis=0)[:, 1:], norms
            )
            fits.append(
                Clustering(k, labels, centers.take(non_empty_ids, axis=0), *metrics)
            )
    return fits


def _run_lloyd_on_prefixes(points, initial_centers, ks, max_iterations):
    """Batched ``run_lloyd`` on the first k centers for each k, with cluster IDs unique across fits.

    Returns the cluster assignments of each fit and, for each cluster, its center, vector sum, size
    and the relative distances to its mean. All fits iterate in lockstep. Each iteration updates the
    sums incrementally from the reassigned points, which is exact for integers, and recomputes
    distances only for the clusters that gained or lost points.
    """
    (size, width), offsets = points.shape, ks.cumsum() - ks
    center_idx = np.arange(ks.sum()) - offsets.repeat(ks)
    centers = initial_centers.take(center_idx, axis=0)
    initial_dists = _relative_distances(points, initial_centers)
    assignments = np.zeros((len(initial_centers), size), np.intp)
    min_dists = initial_dists[0]
    for i in range(1, len(initial_centers)):
        assignments[i] = np.where(initial_dists[i] < min_dists, i, assignments[i - 1])
        min_dists = np.minimum(min_dists, initial_dists[i])
    assignments = assignments.take(ks - 1, axis=0) + offsets[:, None]
    columns, values = _nonzero_entries(points)
    sums = np.zeros(centers.shape)
    sizes = np.zeros(len(centers), np.intp)

    def update_cluster_stats(ufunc, point_ids, cluster_ids):
        flat_idx = columns.take(point_ids, axis=1) + cluster_ids * width
        ufunc.at(sums.ravel(), flat_idx.ravel(), values.take(point_ids, axis=1).ravel())
        counts = np.bincount(cluster_ids, minlength=len(sizes))
        ufunc(sizes, counts, out=sizes)
        return counts

    all_point_ids = np.arange(size)
    active_fits = np.arange(len(ks))
    changed_clusters = np.arange(len(centers))
    update_cluster_stats(np.add, np.tile(all_point_ids, len(ks)), assignments.ravel())
    dists = np.empty((len(centers), size))
    min_other_dists = np.empty(assignments.shape)
    dists_by_fit = np.split(dists, offsets[1:])
    flat_dists = dists.ravel()
    assigned_idx = assignments * size + all_point_ids
    candidate_offsets = (
        offsets[:, None] + np.minimum(np.arange(len(initial_centers)), ks[:, None] - 1)
    ) * size
    for iteration in itertools.count():
        counts = sizes.take(changed_clusters)
        means = sums.take(changed_clusters, axis=0) / np.maximum(counts, 1)[:, None]
        dists[changed_clusters] = _deduplicated_distances(points, means)
        dists[changed_clusters[counts == 0]] = np.inf
        if iteration == max_iterations:
            break
        centers[changed_clusters] = means
        flat_idx = assigned_idx.take(active_fits, axis=0)
        assigned_dists, flat_dists[flat_idx] = flat_dists.take(flat_idx), np.inf
        for row, fit_id in zip(min_other_dists, active_fits.tolist()):
            np.minimum.reduce(dists_by_fit[fit_id], out=row)
        flat_dists[flat_idx] = assigned_dists
        fit_ids, point_ids = np.divmod(
            (min_other_dists[: len(active_fits)] <= assigned_dists)
            .ravel()
            .nonzero()[0],
            size,
        )
        fit_ids = active_fits.take(fit_ids)
        nearest = flat_dists.take(
            candidate_offsets.take(fit_ids, axis=0) + point_ids[:, None]
        ).argmin(axis=1)
        old_clusters = assignments[fit_ids, point_ids]
        new_clusters = offsets.take(fit_ids) + nearest
        moved = (old_clusters != new_clusters).nonzero()[0]
        if not len(moved):
            break
        fit_ids, point_ids, old_clusters, new_clusters = (
            fit_ids[moved],
            point_ids[moved],
            old_clusters[moved],
            new_clusters[moved],
        )
        assignments[fit_ids, point_ids], assigned_idx[fit_ids, point_ids] = (
            new_clusters,
            new_clusters * size + point_ids,
        )
        change_counts = update_cluster_stats(
            np.subtract, point_ids, old_clusters
        ) + update_cluster_stats(np.add, point_ids, new_clusters)
        changed_clusters = change_counts.nonzero()[0]
        active_fits = np.bincount(fit_ids).nonzero()[0]
    return assignments, centers, sums, sizes, dists


def _nonzero_entries(points):
    """Return column indices and values of non-zero entries, zero-padded to ``(entries, points)``."""
    row_idx, col_idx = np.divmod(np.flatnonzero(points != 0), points.shape[1])
    counts = np.bincount(row_idx, minlength=len(points))
    entry_idx = np.arange(len(row_idx)) - (counts.cumsum() - counts).take(row_idx)
    values = np.zeros((counts.max(), len(points)))
    columns = np.zeros(values.shape, np.intp)
    columns[entry_idx, row_idx], values[entry_idx, row_idx] = (
        col_idx,
        points[row_idx, col_idx],
    )
    return columns, values


def _deduplicated_distances(points, centers):
    """Compute ``_relative_distances``, deduplicating centers shared across fits on large inputs."""
    if len(points) * len(centers) < SHARED_DISTANCES_THRESHOLD:
        return _relative_distances(points, centers)
    order = centers[:, 0].argsort()
    sorted_centers = centers.take(order, axis=0)
    is_distinct = np.ones(len(centers), bool)
    (sorted_centers[1:] != sorted_centers[:-1]).any(axis=1, out=is_distinct[1:])
    inverse_idx = (is_distinct.cumsum() - 1).take(order.argsort())
    return _relative_distances(points, sorted_centers[is_distinct]).take(
        inverse_idx, axis=0
    )


def _approximate_silhouettes(assignments, sizes, dists, norms, ks):
    """Return each fit's silhouette up to rounding, or -inf if undefined. Overwrites ``dists``."""
    assigned_idx = assignments * len(norms) + np.arange(len(norms))
    assigned_sizes = sizes.take(assignments)
    dist_to_mean = dists.take(assigned_idx) + norms
    offsets = ks.cumsum() - ks
    variances = np.bincount(
        assignments.ravel(), dist_to_mean.ravel(), len(sizes)
    ) / np.maximum(sizes, 1)
    intra_dists = (
        (dist_to_mean + variances.take(assignments))
        * assigned_sizes
        / np.maximum(assigned_sizes - 1, 1)
    )
    dists += variances[:, None]
    dists.ravel()[assigned_idx] = np.inf
    inter_dists = (
        np.array(
            [dists[offset : offset + k].min(axis=0) for offset, k in zip(offsets, ks)]
        )
        + norms
    )
    denominator = np.maximum(intra_dists, inter_dists)
    has_multiple_clusters = assigned_sizes[:, :1] < len(norms)
    is_valid = (assigned_sizes > 1) & (denominator > 0) & has_multiple_clusters
    scores = np.divide(
        inter_dists - intra_dists,
        denominator,
        out=np.zeros(denominator.shape),
        where=is_valid,
    )
    return np.where(has_multiple_clusters[:, 0], scores.mean(axis=1), -np.inf)


def _rate(points, labels, sums, norms):
    """Like ``evaluate_clustering``, given cluster ``sums`` and point ``norms`` sans the counter."""
    sizes = np.bincount(labels)
    assigned_idx = labels * len(labels) + np.arange(len(labels))
    calendar_means = sums / sizes[:, None]
    dist_to_mean = (
        np.vecdot(calendar_means, calendar_means)[:, None]
        - 2 * calendar_means @ points[:, 1:].T
        + norms
    )
    # Shift by a cluster member's counter to preserve precision in tight clusters of large values.
    shifts = np.empty(len(sizes))
    shifts[labels] = points[:, 0]
    deviations = points[:, 0] - shifts[:, None]
    deviations -= (np.bincount(labels, deviations.take(assigned_idx)) / sizes)[:, None]
    dist_to_mean += deviations * deviations
    errors = np.bincount(labels, dist_to_mean.take(assigned_idx))
    if len(sizes) == 1:
        return errors.sum(), None

    mean_dists = dist_to_mean + (errors / sizes)[:, None]
    num_other_members = sizes[labels] - 1
    intra_dists = (
        mean_dists.take(assigned_idx)
        * (num_other_members + 1)
        / np.maximum(num_other_members, 1)
    )
    mean_dists.put(assigned_idx, np.inf)
    inter_dists = mean_dists.min(axis=0)
    is_valid = (num_other_members > 0) & (intra_dists != inter_dists)
    scores = (inter_dists - intra_dists)[is_valid] / np.maximum(
        intra_dists, inter_dists
    )[is_valid]
    # Round so that equally good clusterings tie despite floating-point noise.
    return errors.sum(), round(float(scores.sum()) / len(labels), 12)


def _relative_distances(points, centers):
    """Return squared distances minus each point's ``_squared_norms``, constant across centers.

    The counter is subtracted before squaring: with counters in the millions, the rounding error
    from expanding the square would dominate the calendar features. The product of quantized centers
    and one-hot points is exact, so ties break identically on any CPU and for any number of points.
    """
    factors, center_norms = _center_terms(centers)
    result = points[:, 0] - centers[:, :1]
    result *= result
    result += factors @ points[:, 1:].T
    result += center_norms
    return result


def _center_terms(centers):
    """Return -2 times each quantized center, and its squared norm, both excluding the counter."""
    calendar_features = centers[:, 1:].copy()
    return np.rint(calendar_features * QUANTIZATION_SCALE) * (
        -2 / QUANTIZATION_SCALE
    ), (calendar_features * calendar_features).sum(axis=1, keepdims=True)


def _squared_norms(points):
    """Return each point's squared norm, excluding the counter."""
    return np.vecdot(points[:, 1:], points[:, 1:])
