"""Test that selecting the best k matches a full sweep while scoring only a few fits exactly."""

import numpy as np
import pytest

from tallywatch.kernels import kmeans


@pytest.mark.parametrize("iterations", [1, 20])
def test_only_top_candidates_are_scored_exactly(iterations, monkeypatch):
    rng = np.random.default_rng(0)
    feature_matrices = []
    expected_fits = []
    num_fits = 0
    for size in (2, 3, 19, 21, 90, 400, 1200):
        for low, high in [(0, 1), (0, 50), (-(2**31), 2**31), (2**31 - 9, 2**31)]:
            calendar_features = [np.arange(size) % 7, np.arange(size) // 15]
            vocabularies = [np.unique(values) for values in calendar_features]
            feature_matrices.append(
                kmeans.build_feature_matrix(
                    rng.integers(low, high, size), calendar_features, vocabularies
                )
            )
    for seed, points in enumerate(feature_matrices):
        fits = kmeans.sweep_k(points, 20, iterations, np.random.default_rng(seed))
        expected_fits.append(max(fits, key=lambda fit: fit.silhouette))
        num_fits += len(fits)

    score_calls, original_score_fn = [], kmeans._rate
    monkeypatch.setattr(
        kmeans, "_rate", lambda *args: score_calls.append(1) or original_score_fn(*args)
    )
    rngs = [np.random.default_rng(seed) for seed in range(len(feature_matrices))]
    for actual, expected in zip(
        kmeans.fit_best(feature_matrices, 20, iterations, rngs),
        expected_fits,
        strict=True,
    ):
        assert all(map(np.array_equal, actual, expected))
    assert len(score_calls) < num_fits / 5
