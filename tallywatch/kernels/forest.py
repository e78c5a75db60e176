"""Isolation trees (Liu, Ting and Zhou, 2008), built in batches, one level at a time.

Points have one or two features and are stored with shape ``(features, points)``. A *cell* is a
(point, tree) pair.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallywatch.kernels.point_sets import (
    WORD_BITS,
    PointSets,
    SortedPoints,
    take_unchecked,
)

LEAF = -1
EULER_GAMMA = 0.5772156649
# Cells processed per block. Keeps the arrays in cache and memory usage flat on long series.
BLOCK_CELLS = 24_000
# Limits for storing nodes as bitsets, keeping lookup tables small. Larger trees are built per cell.
MAX_SET_POINTS, MAX_SET_DEPTH = 4096, 11
# Forests of similar size are batched, up to this many cells, to amortize per-call overhead.
GROUP_CELLS = 150_000


class Forest(NamedTuple):
    """The nodes of all trees in level order.

    The roots come first, followed by the two children of each internal node, in parent order.
    """

    feature: np.ndarray  # Index of the split feature, or LEAF.
    value: np.ndarray  # Split threshold for an internal node, path length for a leaf.


class TrainingInput(NamedTuple):
    """Training input for one forest: points, their frequencies (``copies``) and a dedicated RNG."""

    points: np.ndarray
    copies: np.ndarray
    sample_size: int
    depth_limit: int
    rng: np.random.Generator


def typical_path(size):
    """Return the average path length needed to isolate one of ``size`` points in a random tree."""
    n = np.maximum(size, 3)
    estimate = 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(size > 2, estimate, size == 2)


def fit_forest(
    points, copies, trees, sample_size, depth_limit, rng
) -> tuple[Forest, np.ndarray]:
    """Fit a forest on points with frequencies ``copies``; also return their mean path lengths."""
    return fit_forests(
        [TrainingInput(points, copies, sample_size, depth_limit, rng)], trees
    )[0]


def fit_forests(
    inputs: Sequence[TrainingInput], trees: int, keep_trees: bool = True
) -> list[tuple[Forest | None, np.ndarray]]:
    """Return the forest and mean path lengths for each input, independent of the other inputs."""
    nodes = [[] for _ in inputs]
    total_path_lengths = [0] * len(inputs)
    for indices in _group_training_inputs(inputs, trees):
        for block in _build_tree_blocks(
            [inputs[i] for i in indices], trees, keep_trees
        ):
            for i, (block_nodes, path_lengths) in zip(indices, block):
                total_path_lengths[i] += path_lengths
                if keep_trees:
                    nodes[i].append(block_nodes)
    forests = (
        _merge_in_level_order(blocks) if keep_trees else None for blocks in nodes
    )
    return [
        (forest, total / trees) for forest, total in zip(forests, total_path_lengths)
    ]


def mean_path_lengths(forest: Forest, points) -> np.ndarray:
    """Return each point's path length, averaged over the trees."""
    trees, inner = _get_node_layout(forest.feature)
    left_child = np.arange(len(forest.feature))
    left_child[inner] = trees + 2 * np.arange(len(inner))
    thresholds = np.full((len(points), len(left_child)), np.inf)
    thresholds[forest.feature[inner], inner] = forest.value[inner]
    height = tree_shapes(forest.feature)[0].max()

    path_lengths = np.empty(points.shape[1])
    block_size = max(1, BLOCK_CELLS // trees)
    for start in range(0, len(path_lengths), block_size):
        values = points[:, start : start + block_size].repeat(trees, axis=1)
        node = np.tile(np.arange(trees), values.shape[1] // trees)
        for _ in range(height):
            node = _descend(node, values, thresholds, left_child)
        path_lengths[start : start + block_size] = (
            forest.value.take(node).reshape(-1, trees).mean(axis=1)
        )
    return path_lengths


def round_up_thresholds(forest: Forest, feature: int) -> Forest:
    """Round up a feature's thresholds, except at the roots. Integer values keep the same paths."""
    should_round = forest.feature == feature
    should_round[: _get_node_layout(forest.feature)[0]] = False
    return Forest(
        forest.feature, np.where(should_round, np.ceil(forest.value), forest.value)
    )


def tree_shapes(feature) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth and leaf count of each tree."""
    trees, _ = _get_node_layout(feature)
    depths = np.zeros(trees, np.int32)
    leaf_counts = np.ones(trees, np.int32)
    tree_ids, start = np.arange(trees), 0
    while len(tree_ids):
        split_tree_ids = tree_ids[feature[start : start + len(tree_ids)] != LEAF]
        split_counts = np.bincount(split_tree_ids, minlength=trees)
        depths += split_counts > 0
        leaf_counts += split_counts
        tree_ids, start = split_tree_ids.repeat(2), start + len(tree_ids)
    return depths, leaf_counts


def _get_node_layout(feature):
    """Return the number of trees and the indices of the internal nodes."""
    inner = np.flatnonzero(feature != LEAF)
    return len(feature) - 2 * len(inner), inner


def _descend(node, values, thresholds, left_child):
    """Move every cell down one level. A leaf is its own left child, with an infinite threshold."""
    goes_right = values[0] >= thresholds[0].take(node)
    for value, threshold in zip(values[1:], thresholds[1:]):
        goes_right |= value >= threshold.take(node)
    return left_child.take(node) + goes_right


def _merge_in_level_order(blocks) -> Forest:
    feature, value, depth = map(np.concatenate, zip(*blocks))
    level_order = depth.argsort(kind="stable")
    return Forest(feature[level_order], value[level_order])


def _supports_bitsets(dataset: TrainingInput) -> bool:
    is_small = (
        len(dataset.copies) <= MAX_SET_POINTS and dataset.depth_limit <= MAX_SET_DEPTH
    )
    return is_small and np.isfinite(dataset.points).all()


def _group_training_inputs(inputs, trees) -> Iterator[list[int]]:
    """Yield groups of input indices to fit together. Inputs in a group share a depth limit."""
    shapes = sorted(
        (dataset.depth_limit, len(dataset.copies), i)
        for i, dataset in enumerate(inputs)
    )
    group = []
    for depth_limit, size, index in shapes:
        if not _supports_bitsets(inputs[index]):
            yield [index]
            continue
        if group:
            smallest = inputs[group[0]]
            num_cells = (
                (len(group) + 1)
                * min(trees, _trees_per_block(smallest))
                * (size + WORD_BITS)
            )
            if num_cells > GROUP_CELLS or depth_limit != smallest.depth_limit:
                yield group
                group = []
        group.append(index)
    if group:
        yield group


def _trees_per_block(dataset: TrainingInput) -> int:
    return max(1, BLOCK_CELLS // len(dataset.copies))


def _build_tree_blocks(group, trees, keep_trees):
    """For each block of trees, yield the nodes and summed path lengths of every input."""
    block_sizes = [_trees_per_block(dataset) for dataset in group]
    remaining = np.full(len(group), trees)
    first = group[0]
    points = _pad_and_stack([dataset.points[None] for dataset in group], float)
    use_ranges = len(first.points) == 1 and not keep_trees
    point_index = (
        (SortedPoints if use_ranges else PointSets)(points)
        if _supports_bitsets(first)
        else None
    )
    while remaining.any():
        tree_counts = np.minimum(block_sizes, remaining)
        remaining -= tree_counts
        samples = [
            dataset.rng.multivariate_hypergeometric(
                dataset.copies, dataset.sample_size, count, method="count"
            )
            for dataset, count in zip(group, tree_counts.tolist())
        ]
        if not point_index:
            yield [
                _build_trees_by_cells(
                    first.points, samples[0], first.depth_limit, first.rng
                )
            ]
        elif use_ranges:
            yield _build_trees_by_ranges(point_index, group, samples)
        else:
            yield _build_trees_by_bitsets(point_index, group, samples, keep_trees)


def _pad_and_stack(arrays, dtype) -> np.ndarray:
    """Concatenate arrays along the first axis, zero-padding the last axis to a common length."""
    width = max(array.shape[-1] for array in arrays)
    start = 0
    result = np.zeros((sum(map(len, arrays)), *arrays[0].shape[1:-1], width), dtype)
    for array in arrays:
        result[start : start + len(array), ..., : array.shape[-1]] = array
        start += len(array)
    return result


def _interleave(left, right) -> np.ndarray:
    """Interleave two arrays, matching the order of left and right children within a level."""
    result = np.empty(2 * len(left), left.dtype)
    result[::2], result[1::2] = left, right
    return result


def _choose_cuts(low, high, varies, inner, draws):
    """Choose each internal node's split feature and threshold from two uniform draws."""
    (num_features, num_nodes), (feature_draw, threshold_draw) = low.shape, draws
    split_feature = (feature_draw * num_features).astype(np.intp)
    split_feature ^= ~varies.take(
        split_feature * num_nodes + inner
    )  # If constant, use the other feature.
    flat_idx = split_feature * num_nodes + inner
    low = take_unchecked(low, flat_idx)
    high = take_unchecked(high, flat_idx)
    threshold = low + threshold_draw * (high - low)
    # Between adjacent floats the threshold can round down to ``low``, leaving one child empty.
    return split_feature, np.where(threshold > low, threshold, high)


def _draw_uniforms(group, bounds, tree_ids) -> np.ndarray:
    """Draw two uniform values per internal node, using the RNG of the input its tree belongs to."""
    offsets = tree_ids.searchsorted(bounds).tolist()
    draws = [
        dataset.rng.random((2, end - start))
        for dataset, start, end in zip(group, offsets, offsets[1:])
    ]
    return np.concatenate(draws, axis=1)


def _build_trees_by_bitsets(point_sets: PointSets, group, samples, keep_trees):
    """Like ``_build_trees_by_cells`` for each input, but working per node instead of per cell.

    A node's *path code* is its tree index followed by one bit per level, set for a right branch.
    """
    height = int(group[0].depth_limit)
    tree_counts = [len(sample) for sample in samples]
    weights = _pad_and_stack(samples, np.int64)
    bounds = np.cumsum([0, *tree_counts])
    tree_to_input, path_codes = np.arange(len(group)).repeat(tree_counts), [
        np.arange(len(weights)) << height
    ]
    bitsets = point_sets.pack(np.split(weights > 0, bounds[1:-1]))
    branch_bits = np.zeros(weights.shape, np.uint8 if height <= 8 else np.uint16)
    word_idx = np.arange(len(tree_to_input) * point_sets.words).reshape(
        len(tree_to_input), -1
    )
    input_ids = tree_to_input
    node_to_slot = np.arange(len(tree_to_input))
    splits = []
    start = 0
    for levels_below in reversed(range(height)):
        low, high = point_sets.extremes(bitsets, input_ids)
        varies = high > low
        inner = take_unchecked(varies[0] | varies[-1], node_to_slot).nonzero()[0]
        if not len(inner):
            branch_bits <<= levels_below + 1
            break
        codes, indices = take_unchecked(path_codes[-1], inner), take_unchecked(
            node_to_slot, inner
        )
        tree_ids = codes >> height
        input_ids = take_unchecked(input_ids, indices)
        split_feature, threshold = _choose_cuts(
            low, high, varies, indices, _draw_uniforms(group, bounds, tree_ids)
        )
        splits.append((start + inner, split_feature, threshold))
        start += len(path_codes[-1])
        # The deepest nodes need no min/max, so only the last bitset ordering is split for them.
        parents = bitsets if levels_below else bitsets[-1:]
        bitsets = point_sets.split(
            parents,
            indices,
            point_sets.rank(input_ids * point_sets.features + split_feature, threshold),
        )
        input_ids = np.concatenate([input_ids, input_ids])
        node_to_slot = _interleave(*np.arange(len(input_ids)).reshape(2, -1))
        path_codes.append(_interleave(codes, codes + (1 << levels_below)))
        # Nodes on the same level are disjoint, so summing their bitsets gives their union.
        right_mask = np.zeros(word_idx.size, np.uint64)
        np.add.at(
            right_mask,
            take_unchecked(word_idx, tree_ids, axis=0).ravel(),
            bitsets[-1, len(inner) :].ravel(),
        )
        branch_bits += branch_bits
        branch_bits += point_sets.unpack(right_mask)

    leaf_codes = branch_bits + path_codes[0][:, None]
    path_lengths = np.empty(len(tree_to_input) << height)
    leaf_sizes = np.zeros(len(path_lengths), np.int64)
    np.add.at(leaf_sizes, leaf_codes.ravel(), weights.ravel())
    avg_path_lengths = typical_path(
        np.arange(max(dataset.sample_size for dataset in group) + 1)
    )
    # A left child shares its parent's path code, so the last write to each code is the leaf's.
    for level, codes in enumerate(path_codes):
        path_lengths[codes] = take_unchecked(
            level + avg_path_lengths, take_unchecked(leaf_sizes, codes)
        )
    if keep_trees:
        depth = np.arange(len(path_codes), dtype=np.int8).repeat(
            [len(codes) for codes in path_codes]
        )
        path_codes = np.concatenate(path_codes)
        feature = np.full(len(depth), LEAF, np.int8)
        value = take_unchecked(path_lengths, path_codes)
        for inner, split_feature, threshold in splits:
            feature[inner], value[inner] = split_feature, threshold

    results = []
    for dataset, first, stop in zip(group, bounds, bounds[1:]):
        nodes = None
        if keep_trees:
            indices = np.flatnonzero(
                (path_codes >= first << height) & (path_codes < stop << height)
            )
            nodes = feature.take(indices), value.take(indices), depth.take(indices)
        results.append(
            (
                nodes,
                take_unchecked(
                    path_lengths, leaf_codes[first:stop, : len(dataset.copies)].T
                ).sum(axis=1),
            )
        )
    return results


def _build_trees_by_ranges(sorted_points: SortedPoints, group, samples):
    """Compute the path lengths of ``_build_trees_by_bitsets`` for one feature, without bitsets.

    With each tree's cells sorted by the feature, a node is a contiguous ``[start, stop)`` range.
    """
    tree_counts = [len(sample) for sample in samples]
    size = sorted_points.size
    orders = sorted_points.orders[:, 0]
    tree_to_input = np.arange(len(group)).repeat(tree_counts)
    bounds = np.cumsum([0, *tree_counts])
    padded = np.split(_pad_and_stack(samples, np.int64), bounds[1:-1])
    weights = np.concatenate(
        [take_unchecked(sample, order, axis=1) for sample, order in zip(padded, orders)]
    )
    is_sampled = weights > 0
    prefix_counts = np.zeros(weights.size + 1, np.intp)
    is_sampled.cumsum(out=prefix_counts[1:])
    sampled_values = take_unchecked(
        sorted_points.values.reshape(-1, size), tree_to_input, axis=0
    )[is_sampled][None]

    tree_ids = np.arange(len(tree_to_input))
    depth = np.full(weights.size, -1, np.int8)
    start = tree_ids * size
    stop = (tree_ids + 1) * size
    depth[start] = 0
    for level in range(1, group[0].depth_limit + 1):
        low = take_unchecked(
            sampled_values, take_unchecked(prefix_counts, start), axis=1
        )
        high = take_unchecked(
            sampled_values, take_unchecked(prefix_counts, stop) - 1, axis=1
        )
        varies = high > low
        inner = varies[0].nonzero()[0]
        if not len(inner):
            break
        tree_ids = take_unchecked(tree_ids, inner)
        _, threshold = _choose_cuts(
            low, high, varies, inner, _draw_uniforms(group, bounds, tree_ids)
        )
        input_ids = take_unchecked(tree_to_input, tree_ids)
        split_idx = (
            sorted_points.rank(input_ids, threshold) + (tree_ids - input_ids) * size
        )
        start = _interleave(take_unchecked(start, inner), split_idx)
        stop = _interleave(split_idx, take_unchecked(stop, inner))
        tree_ids, depth[start] = _interleave(tree_ids, tree_ids), level

    leaf_starts = np.flatnonzero(depth >= 0)
    avg_path_lengths = typical_path(
        np.arange(max(dataset.sample_size for dataset in group) + 1)
    )
    path_lengths = take_unchecked(depth, leaf_starts) + take_unchecked(
        avg_path_lengths, np.add.reduceat(weights.ravel(), leaf_starts)
    )
    cell_path_lengths = path_lengths.repeat(
        np.diff(leaf_starts, append=weights.size)
    ).reshape(-1, size)
    totals = np.empty(orders.shape)
    for total, order, first, end in zip(totals, orders, bounds, bounds[1:]):
        total[order] = cell_path_lengths[first:end].T.copy().sum(axis=1)
    return [
        (None, total[: len(dataset.copies)]) for dataset, total in zip(group, totals)
    ]


def _build_trees_by_cells(points, samples, depth_limit, rng):
    """Build a tree per row of ``samples``; return the nodes and each point's summed path length."""
    trees, size = samples.shape
    weights = samples.T.ravel()
    values = points.repeat(trees, axis=1)
    # Out-of-sample cells are routed down the tree but masked out of each node's min and max.
    unsampled_mask = np.where(weights, 0.0, np.inf)
    values_for_min = values + unsampled_mask
    values_for_max = values - unsampled_mask

    capacity = 2 * trees * min(size, 2**depth_limit)
    feature = np.full(capacity, LEAF, np.int8)
    depth = np.zeros(capacity, np.int8)
    thresholds = np.full((len(points), capacity), np.inf)
    left_child = np.arange(capacity)
    node = np.tile(left_child[:trees], size)
    num_nodes = trees
    for level in range(1, depth_limit + 1):
        low = np.full((len(points), num_nodes), np.inf)
        high = -low
        for axis in range(len(points)):
            np.minimum.at(low[axis], node, values_for_min[axis])
            np.maximum.at(high[axis], node, values_for_max[axis])
        varies = high > low
        inner = (varies[0] | varies[-1]).nonzero()[0]
        if not len(inner):
            break
        split_feature, threshold = _choose_cuts(
            low, high, varies, inner, rng.random((2, len(inner)))
        )
        thresholds[split_feature, inner] = threshold
        feature[inner] = split_feature
        left_child[inner] = np.arange(num_nodes, num_nodes + 2 * len(inner), 2)
        depth[num_nodes : num_nodes + 2 * len(inner)] = level
        num_nodes += 2 * len(inner)
        node = _descend(node, values, thresholds, left_child)

    feature = feature[:num_nodes]
    depth = depth[:num_nodes]
    path_lengths = depth + typical_path(np.bincount(node, weights, num_nodes))
    value = np.where(
        feature == LEAF, path_lengths, thresholds[:, :num_nodes].min(axis=0)
    )
    return (feature, value, depth), path_lengths.take(node).reshape(size, trees).sum(
        axis=1
    )
