"""Split texts into phrases at content-defined cut points, which depend only on the following bytes.

The cut points form a synchronizing set (Kempa and Kociumaka, 2019). A position is a cut point if,
among the hashes of the ``spacing``-byte strings that start within ``spacing`` bytes after it, the
first or the last is the minimum. Each cut point is therefore determined by ``2 * spacing`` bytes,
and identical passages are split identically. Cut points are at most ``spacing`` bytes apart, and
half that on average.

A phrase extends from one cut point through the bytes that determine the next, as in prefix-free
parsing. Two suffixes that start at cut points therefore share a phrase if and only if they share
all of its bytes.
"""

import numpy as np

from tallywatch.llm.hashing import range_digests, rolling_hashes

MAX_SPACING = 255

# ``step`` is the distance to the next cut point. A match can extend ``before`` bytes back and
# ``beyond`` bytes past the phrase's end without covering another cut point or phrase of the same text.
PHRASE_DTYPE = np.dtype(
    [
        ("digest", np.uint64, (1,)),
        ("offset", np.uint32),
        ("step", np.uint8),
        ("before", np.uint8),
        ("beyond", np.uint8),
    ]
)

# Long texts are hashed in chunks that fit in the CPU cache.
_SCAN_CHUNK_SIZE = 2**15


def split_phrases(text: bytes, offset: int, spacing: int) -> np.ndarray:
    """Split a text that starts at ``offset`` into an array of ``PHRASE_DTYPE`` records."""
    data = np.frombuffer(text, np.uint8)
    cut_points = np.concatenate(
        [
            start
            + _find_cut_points(
                data[start : start + _SCAN_CHUNK_SIZE + 2 * spacing - 1], spacing
            )
            for start in range(0, len(data) + 1, _SCAN_CHUNK_SIZE)
        ]
    )
    gaps = np.diff(np.concatenate([[-1], cut_points, [len(text) - 2 * spacing + 1]]))
    phrases = np.empty(len(cut_points[:-1]), PHRASE_DTYPE)
    phrases["digest"] = range_digests(
        text, cut_points[:-1], cut_points[1:] + 2 * spacing
    )[:, :1]
    phrases["offset"], phrases["step"] = offset + cut_points[:-1], gaps[1:-1]
    phrases["before"], phrases["beyond"] = gaps[:-2] - 1, gaps[2:] - 1
    return phrases


def phrase_end_offsets(phrases: np.ndarray, spacing: int) -> np.ndarray:
    """Return the exclusive end offset of each phrase."""
    return phrases["offset"].astype(np.int64) + phrases["step"] + 2 * spacing


def _find_cut_points(data: np.ndarray, spacing: int) -> np.ndarray:
    hashes = (rolling_hashes(data, spacing) >> np.uint64(32)).astype(np.uint32)
    window_min, window_size = hashes, 1
    while window_size <= spacing:
        step = min(window_size, spacing + 1 - window_size)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        window_size = window_size + step
    return np.flatnonzero(
        (hashes[:-spacing] == window_min) | (hashes[spacing:] == window_min)
    )
