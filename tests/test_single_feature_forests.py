"""Tests that single-feature forests are fitted without using `PointSets`."""

import numpy as np

from tallywatch.kernels import forest
from tests.test_joint_forests import generate_training_sets


def test_sorted_run_and_cell_algorithms_give_identical_path_lengths(monkeypatch):
    monkeypatch.setattr(forest, "PointSets", None)
    sorted_run_results = forest.fit_forests(
        list(generate_training_sets(1)), 100, keep_trees=False
    )
    monkeypatch.setattr(forest, "MAX_SET_POINTS", 0)
    cell_results = forest.fit_forests(
        list(generate_training_sets(1)), 100, keep_trees=False
    )
    for (_, path_lengths), (_, expected) in zip(
        sorted_run_results, cell_results, strict=True
    ):
        assert np.array_equal(path_lengths, expected)
