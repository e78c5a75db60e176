"""Vectorised encoding of word batches with a shared streaming Viterbi search.

All words advance one character at a time. State transitions are cached in an array-backed hash
table, so each character costs a few array operations and the search only runs on cache misses.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywatch.llm.batches import list_array
from tallywatch.llm.viterbi import END_OF_TEXT, MAX_CACHED_STEPS, StreamingViterbi

_CODE_BITS, _TABLE_BITS = 21, 20
# End-of-word sentinel, outside the Unicode code point range.
_END_CODE = 2**_CODE_BITS - 1
# Longer words would be stragglers in the batch, so it is faster to encode them individually.
_MAX_WORD_LENGTH = 256


class VectorizedWordEncoder:
    """Encodes arrays of normalised words."""

    def __init__(self, search: StreamingViterbi):
        self._search = search
        self._reset()

    def encode(self, words: pa.StringArray) -> pa.BinaryArray:
        """Encode each word, with the same result as ``StreamingViterbi.encode``."""
        if len(self._windows) + len(self._outputs) > MAX_CACHED_STEPS:
            self._reset()
        is_long = pc.greater(pc.utf8_length(words), _MAX_WORD_LENGTH)
        encoded_long = pa.array(
            map(self._search.encode, words.filter(is_long).to_pylist()), pa.binary()
        )
        encoded_short = self._encode_together(pc.if_else(is_long, "", words))
        return pc.replace_with_mask(encoded_short, is_long, encoded_long)

    def _encode_together(self, words: pa.StringArray) -> pa.BinaryArray:
        lengths = pc.utf8_length(words).to_numpy()
        text = pc.binary_join(list_array(words, [len(words)]), "")[0].as_py()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32)
        code_points = np.insert(code_points, np.cumsum(lengths), _END_CODE)
        output_ids = np.empty(len(code_points), np.int32)
        positions = np.cumsum(lengths + 1) - lengths - 1
        window_ids = np.zeros(len(words), np.int64)
        while len(positions):
            _, window_ids, output_ids[positions] = self._look_up(
                window_ids << _CODE_BITS | code_points[positions]
            ).T
            is_active = code_points[positions] != _END_CODE
            positions = positions[is_active] + 1
            window_ids = window_ids[is_active]
        committed = pa.array(list(self._outputs), pa.binary()).take(output_ids)
        return pc.binary_join(list_array(committed, lengths + 1), b"")

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return (key, next window id, output id) for each packed (window id, code point) key."""
        slots = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(
            64 - _TABLE_BITS
        )
        transitions = self._table.take(slots.view(np.int64), axis=0)
        misses = np.flatnonzero(transitions[:, 0] != keys)
        if len(misses):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = np.array([self._ask(key) for key in unique_keys.tolist()])[
                inverse
            ]
            transitions[misses] = self._table[slots[misses]] = computed
        return transitions

    def _ask(self, key: int) -> tuple[int, int, int]:
        window_id, code_point = divmod(key, 2**_CODE_BITS)
        character = END_OF_TEXT if code_point == _END_CODE else chr(code_point)
        committed, window = self._search.step(self._windows[window_id], character)
        window_id = self._numbers.setdefault(id(window), len(self._windows))
        if window_id == len(self._windows):
            self._windows.append(window)
        return key, window_id, self._outputs.setdefault(committed, len(self._outputs))

    def _reset(self) -> None:
        self._table = np.full((2**_TABLE_BITS, 3), -1, np.int64)
        self._windows = [self._search.start()]
        self._numbers = {id(self._windows[0]): 0}
        self._outputs: dict[bytes, int] = {}
