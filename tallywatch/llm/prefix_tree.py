"""Set-similarity self-join over a bounded batch of ordered sets, using a prefix tree (trie).

Each set is a path of weighted tokens in a shared global order. The trie is traversed once, tracking
the candidate sets that can still match a set in the current subtree and their running overlaps.
The overlap with a common prefix is therefore computed once for all sets that share the prefix.
"""

from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

# Long edges are processed in chunks of this many tokens, pruning candidates after each chunk.
_STEP = 64


@dataclass
class _Node:
    """A trie node whose incoming edge covers token positions ``start`` to ``end`` of its members."""

    members: list[int]
    start: int
    end: int = 0
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A trie of weighted token sets.

    ``paths[i]`` holds the token ids of set ``i`` in ascending order, and token ``t`` represents
    ``weights[t]`` elements. ``sizes`` holds the full set sizes, including elements unique to a set.
    """

    def __init__(self, paths: list[np.ndarray], weights: np.ndarray, sizes: np.ndarray):
        self._paths = paths
        self._weights = weights
        self._sizes = sizes
        lengths = np.array([len(path) for path in paths])
        tokens = np.concatenate(paths)
        self._ends = np.cumsum(lengths)
        self._starts = self._ends - lengths
        self._entries = (
            np.repeat(np.arange(len(paths)), lengths) * len(weights) + tokens
        )
        self._weight_before = np.append(0, np.cumsum(weights[tokens]))
        self._root = _build_trie([path.tolist() for path in paths])

    def connect(self, labels: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Merge the component labels of sets with Jaccard similarity of at least ``threshold_pct``.

        Merged components take their smallest label. Sets with the same label are not compared.
        """
        labels, all_sets = labels.copy(), np.arange(len(labels))
        stack = [(self._root, all_sets, np.zeros_like(all_sets))]
        while stack:
            node, candidates, overlaps = stack.pop()
            subtree_labels = labels[node.members]
            if (subtree_labels == subtree_labels[0]).all():
                is_unmerged = labels[candidates] != subtree_labels[0]
                candidates, overlaps = candidates[is_unmerged], overlaps[is_unmerged]
            candidates, overlaps = self._follow_edge(
                node, candidates, overlaps, threshold_pct
            )
            if not len(candidates):
                continue
            for member in node.members:
                if len(self._paths[member]) > node.end:
                    break
                matches = candidates[
                    self._reaches(
                        overlaps, candidates, self._sizes[member], threshold_pct
                    )
                ]
                labels_to_merge = np.append(labels[matches], labels[member])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
            stack += [(child, candidates, overlaps) for child in node.children]
        return labels

    def _follow_edge(
        self,
        node: _Node,
        candidates: np.ndarray,
        overlaps: np.ndarray,
        threshold_pct: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Accumulate overlaps along the edge and prune candidates that cannot reach the threshold."""
        members = np.array(node.members)
        for start in range(node.start, node.end, _STEP):
            if not len(candidates):
                break
            end = min(start + _STEP, node.end)
            tokens = self._paths[members[0]][start:end]
            lookup_keys = candidates[:, None] * len(self._weights) + tokens
            next_indices = np.searchsorted(self._entries, lookup_keys, side="right")
            overlaps = (
                overlaps
                + (self._entries[next_indices - 1] == lookup_keys)
                @ self._weights[tokens]
            )
            max_remaining = self._remaining(members, self._starts[members] + end).max()
            upper_bounds = overlaps + np.minimum(
                self._remaining(candidates, next_indices[:, -1]), max_remaining
            )
            can_match = self._reaches(
                upper_bounds, candidates, self._sizes[members].min(), threshold_pct
            )
            candidates = candidates[can_match]
            overlaps = overlaps[can_match]
        return candidates, overlaps

    def _remaining(
        self, set_indices: np.ndarray, entry_indices: np.ndarray
    ) -> np.ndarray:
        return (
            self._weight_before[self._ends[set_indices]]
            - self._weight_before[entry_indices]
        )

    def _reaches(
        self,
        overlaps: np.ndarray,
        candidates: np.ndarray,
        size: int,
        threshold_pct: int,
    ) -> np.ndarray:
        return 100 * overlaps >= threshold_pct * (
            self._sizes[candidates] + size - overlaps
        )


def _build_trie(paths: list[list[int]]) -> _Node:
    """Build a path-compressed trie. Members are sorted, so paths that end at a node come first."""
    root = _Node(sorted(range(len(paths)), key=paths.__getitem__), 0)
    stack = [root]
    while stack:
        node = stack.pop()
        first = paths[node.members[0]]
        last = paths[node.members[-1]]
        end = node.start
        while end < len(first) and first[end] == last[end]:
            end += 1
        continuations = [
            (paths[member][end], member)
            for member in node.members
            if len(paths[member]) > end
        ]
        node.end = end
        node.children = [
            _Node([member for _, member in branch], end)
            for _, branch in groupby(continuations, key=lambda entry: entry[0])
        ]
        stack += node.children
    return root
