"""Tests that batched forest fitting matches fitting each forest individually without bitsets."""

import numpy as np
import pytest

from tallywatch.kernels import forest


def generate_training_sets(num_features):
    for seed, size in enumerate(
        [1, 2, 3, 63, 64, 65, 100, 129, 239, 241, 300, 500, 900, 40, 40]
    ):
        rng = np.random.default_rng(seed)
        points = rng.integers(-1, [0, 2, 1000][seed % 3], (num_features, size)) / 4
        counts = np.ones(size, np.int64)
        counts[-1] = [1, 0, 30, 1, 5000][seed % 5]
        num_days = int(counts.sum())
        yield forest.TrainingInput(
            points, counts, (9 * num_days + 5) // 10, num_days.bit_length() - 1, rng
        )


@pytest.mark.parametrize("features", [1, 2])
def test_bitset_and_non_bitset_fits_produce_identical_trees_and_path_lengths(
    features, monkeypatch
):
    batched_fits = forest.fit_forests(list(generate_training_sets(features)), 100)
    monkeypatch.setattr(forest, "MAX_SET_POINTS", 0)
    for (points, counts, *fit_args), (model, path_lengths) in zip(
        generate_training_sets(features), batched_fits, strict=True
    ):
        expected_model, expected_path_lengths = forest.fit_forest(
            points, counts, 100, *fit_args
        )
        assert all(
            map(
                np.array_equal,
                (*model, path_lengths),
                (*expected_model, expected_path_lengths),
            )
        )


def test_batched_fits_select_splits_once_per_tree_level(monkeypatch):
    calls = []
    original_choose_cuts = forest._choose_cuts
    monkeypatch.setattr(
        forest,
        "_choose_cuts",
        lambda *args: calls.append(1) or original_choose_cuts(*args),
    )
    points = np.random.default_rng(0).random((2, 40))
    counts = np.ones(40, np.int64)
    training_inputs = [
        forest.TrainingInput(points, counts, 36, 5, np.random.default_rng(seed))
        for seed in range(10)
    ]
    assert (
        len(
            {
                path_lengths.tobytes()
                for _, path_lengths in forest.fit_forests(training_inputs, 100)
            }
        )
        == 10
    )
    assert len(calls) == 5
