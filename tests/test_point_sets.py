"""Tests that split thresholds are ranked correctly by lookup for any range of sorted values."""

import numpy as np
import pytest

from tallywatch.kernels.point_sets import SortedPoints


@pytest.mark.parametrize("scale", [0, 1e-310, 1, 2**31, 1e300])
def test_rank_lookup_matches_binary_search(scale):
    points = np.random.default_rng(0).integers(-50, 200, (3, 2, 70)) ** 3 * float(scale)
    sorted_points = SortedPoints(points)
    for row_index, values in enumerate(np.sort(points).reshape(6, 70)):
        thresholds = np.concatenate(
            [values, np.nextafter(values, values[-1]), (values + values[0]) / 2]
        )
        ranks = sorted_points.rank(np.full(len(thresholds), row_index), thresholds)
        assert np.array_equal(ranks, row_index * 70 + values.searchsorted(thresholds))
