"""Bitset representation of point sets, for splitting and bounding tree nodes 64 points at a time.

A bitset array has shape ``(orderings, sets, words)``. Each set is stored once per feature, with its
bits sorted by that feature, so the first and last set bits give the feature's minimum and maximum.
The final ordering uses the original point order.
"""

import numpy as np

WORD_BITS = 64
# With this many equal-width slots per value, most split thresholds fall into an empty slot.
SLOTS_PER_VALUE = 32
_ONE = np.uint64(1)


def take_unchecked(values, indices, axis=None, out=None) -> np.ndarray:
    """Run ``take`` on known-valid indices. Skipping the bounds check makes it a third faster."""
    return values.take(indices, axis, out, mode="wrap")


class SortedPoints:
    """Sorted index over point clouds of finite values, shaped ``(clouds, features, points)``.

    ``values`` concatenates one sorted row per (cloud, feature) pair.
    """

    def __init__(self, points):
        self.features, self.size = points.shape[1:]
        self.orders = points.argsort(axis=2)
        sorted_rows = np.take_along_axis(points, self.orders, axis=2).reshape(
            -1, self.size
        )
        self.values, row_ids = sorted_rows.ravel(), np.arange(len(sorted_rows)).repeat(
            self.size
        )
        # Complex numbers sort by their real part first, so one binary search covers all rows.
        self._keys = row_ids + 1j * self.values
        half_width = SLOTS_PER_VALUE * self.size // 2
        self._scales = (half_width - 1) / np.maximum(np.abs(sorted_rows).max(axis=1), 1)
        self._zeros = (2.0 * np.arange(len(sorted_rows)) + 1) * half_width
        slot_gaps = np.diff(self._slots(row_ids, self.values), prepend=-1)
        self._first_in_slot = np.arange(points.size).repeat(slot_gaps)

    def rank(self, row_ids, thresholds) -> np.ndarray:
        """Return the index in ``values`` of each row's first value at or above its threshold.

        A threshold must not exceed the maximum of its row.
        """
        ranks = take_unchecked(self._first_in_slot, self._slots(row_ids, thresholds))
        misses = (take_unchecked(self.values, ranks) < thresholds).nonzero()[0]
        ranks[misses] = self._keys.searchsorted(
            take_unchecked(row_ids, misses) + 1j * take_unchecked(thresholds, misses)
        )
        return ranks

    def _slots(self, row_ids, values):
        return (
            values * take_unchecked(self._scales, row_ids)
            + take_unchecked(self._zeros, row_ids)
        ).astype(np.intp)


class PointSets(SortedPoints):
    """Bitset operations on subsets of the clouds. Lookup tables are quadratic in the cloud size."""

    def __init__(self, points):
        super().__init__(points)
        self.words = -(-self.size // WORD_BITS)
        self._starts = np.arange(self.features)[:, None] * self.size
        self._numbers = np.arange(self.words, dtype=np.min_scalar_type(self.words))[
            :, None
        ]

        ranks = self.orders.argsort(axis=2).swapaxes(0, 1)
        reordered_ranks = [
            np.take_along_axis(feature_ranks[:, None], self.orders, axis=2)
            for feature_ranks in ranks
        ]
        bit_indices = np.ravel([*reordered_ranks, self.orders])
        point_masks = np.zeros(
            (len(bit_indices) // self.size, self.size, self.words), np.uint64
        )
        bits = _ONE << (bit_indices & (WORD_BITS - 1)).astype(np.uint64)
        point_masks.put(
            np.arange(len(bit_indices)) * self.words + bit_indices // WORD_BITS, bits
        )
        # For each sorted value, the bitset of all points that precede it.
        prefix_masks = np.zeros_like(point_masks)
        point_masks[:, :-1].cumsum(axis=1, out=prefix_masks[:, 1:])
        self._before = prefix_masks.reshape(-1, points.size, self.words)

    def pack(self, masks) -> np.ndarray:
        """Pack each row of each cloud's mask into a bitset.

        Unselected points are included in the final ordering only.
        """
        sorted_masks = [
            take_unchecked(mask.T.copy(), order, axis=0)
            for mask, order in zip(masks, self.orders)
        ]
        bits = np.zeros(
            (self.features + 1, sum(map(len, masks)), self.words * WORD_BITS), bool
        )
        bits[:-1, :, : self.size] = np.concatenate(sorted_masks, axis=2).swapaxes(1, 2)
        bits[-1, :, : self.size] = True
        return (
            np.packbits(bits, bitorder="little")
            .view("<u8")
            .reshape(len(bits), -1, self.words)
        )

    def unpack(self, bitsets) -> np.ndarray:
        """Unpack each bitset into a row with a 0 or 1 per point."""
        bits = np.unpackbits(
            bitsets.astype("<u8", copy=False).view(np.uint8), bitorder="little"
        )
        return bits.reshape(-1, self.words * WORD_BITS)[:, : self.size]

    def extremes(self, bitsets, cloud_ids) -> tuple[np.ndarray, np.ndarray]:
        """Return the minima and maxima of non-empty sets, each shaped ``(features, sets)``."""
        low_offset = high_offset = self._starts + cloud_ids * (
            self.features * self.size
        )
        low_word = high_word = bitsets[:-1, :, 0]
        if self.words > 1:
            occupied = (bitsets[:-1] != 0).view(np.uint8).swapaxes(1, 2).copy()
            first_idx = (
                self.words - 1 - (occupied * self._numbers[::-1]).max(axis=1)
            ).astype(np.intp)
            last_idx = (occupied * self._numbers).max(axis=1).astype(np.intp)
            set_starts = np.arange(0, occupied.size, self.words).reshape(
                first_idx.shape
            )
            low_word = take_unchecked(bitsets, set_starts + first_idx)
            high_word = take_unchecked(bitsets, set_starts + last_idx)
            low_offset = low_offset + first_idx * WORD_BITS
            high_offset = high_offset + last_idx * WORD_BITS
        lowest_bit = np.bitwise_count(~low_word & (low_word - _ONE))
        # The float exponent gives the highest set bit. Clear the next bit to prevent rounding up.
        highest_bit = (
            (high_word & ~(high_word >> _ONE)).astype(float).view(np.int64) >> 52
        ) - 1023
        return take_unchecked(self.values, low_offset + lowest_bit), take_unchecked(
            self.values, high_offset + highest_bit
        )

    def split(self, bitsets, set_indices, ranks) -> np.ndarray:
        """Split the sets at ``set_indices`` into the points before their rank and the remainder.

        Returns all left children followed by all right children. ``bitsets`` may omit its leading
        orderings.
        """
        children = np.empty((len(bitsets), 2, len(set_indices), self.words), np.uint64)
        for ordering, prefix_masks, (left, right) in zip(
            bitsets, self._before[-len(bitsets) :], children
        ):
            take_unchecked(ordering, set_indices, axis=0, out=right)
            take_unchecked(prefix_masks, ranks, axis=0, out=left)
            left &= right
            right ^= left
        return children.reshape(len(bitsets), -1, self.words)
