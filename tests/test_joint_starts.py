"""Tests that batched k-means initialization yields the same clusters as individual fits."""

import numpy as np

from tallywatch.kernels import kmeans


def test_fit_is_independent_of_other_series_in_batch():
    rng = np.random.default_rng(0)
    feature_matrices = []
    for size in (1, 20, 21, 30, 90, 400, 900):
        for upper_bound in (1, 50, 10**6, 2**31):
            calendar_features = [np.arange(size) % 7, np.arange(size) // 30 % 12]
            categories = [np.unique(values) for values in calendar_features]
            feature_matrices.append(
                kmeans.build_feature_matrix(
                    rng.integers(0, upper_bound, size), calendar_features, categories
                )
            )
    rngs = [np.random.default_rng(seed) for seed in range(len(feature_matrices))]
    batched_fits = kmeans.fit_many(feature_matrices, 20, 20, rngs)
    for seed, (points, actual) in enumerate(
        zip(feature_matrices, batched_fits, strict=True)
    ):
        expected = kmeans.fit(points, 20, 20, np.random.default_rng(seed))
        assert all(map(np.array_equal, actual, expected))
