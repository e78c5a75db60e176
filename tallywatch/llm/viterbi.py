"""Streaming Viterbi segmentation.

The search consumes one character at a time. It keeps only the boundaries where an incomplete piece
could have started, so its window is shorter than the longest piece. Each boundary stores its best
path as a chain of backpointers. Once all survivor paths converge on a boundary, later input cannot
change the pieces before it, and their IDs are committed.

After a commit, the search state depends only on the uncommitted text. State transitions are
therefore cached, and most characters cost a single lookup.
"""

import math
from itertools import chain

from tallywatch.llm.piece_model import PieceModel

END_OF_TEXT = ""
# Together, these limits cap the transition cache at about 150 MB.
MAX_CACHED_STEPS = 400_000
_MAX_CACHED_TEXT_LENGTH = 48

# Best path from the last commit to a boundary: (score, first piece, last piece, parent path).
# Plain tuples are used because millions are allocated.
_Path = tuple[float, str, str, "_Path | None"]
_EMPTY_PATH: _Path = (0.0, "", "", None)
# Surviving boundaries, oldest first: (text read since the boundary, best path to the boundary).
_Survivors = tuple[tuple[str, _Path], ...]
# State transition for one character: (committed IDs, next state).
_Step = tuple[bytes, "_Window"]


class _Window(dict):
    """Search state that maps each next character to its cached transition."""

    __slots__ = ("survivors", "uncommitted")


class StreamingViterbi:
    """Segments normalised text using a ``PieceModel``."""

    def __init__(self, model: PieceModel, max_remembered_steps: int = MAX_CACHED_STEPS):
        self._model = model
        self._capacity = max_remembered_steps
        self._windows: dict[str, _Window] = {}
        self._steps = 0

    def encode(self, text: str) -> bytearray:
        """Return the piece IDs of the best segmentation, packed as 32-bit integers."""
        ids, window = bytearray(), self.start()
        for character in chain(text, [END_OF_TEXT]):
            committed_ids, window = window.get(character) or self.step(
                window, character
            )
            ids += committed_ids
        return ids

    def start(self) -> _Window:
        """Return the initial search state."""
        return self._window("")

    def step(self, window: _Window, character: str) -> _Step:
        """Consume one character and return the committed IDs and the next state.

        On ``END_OF_TEXT``, only the path to the last boundary survives.
        """
        if character in window:
            return window[character]
        survivors = window.survivors
        survivors = (
            survivors[-1:]
            if character == END_OF_TEXT
            else self._extend(survivors, character)
        )
        if len({first_piece for _, (_, first_piece, _, _) in survivors}) == 1:
            transition = self._commit(survivors)
        else:
            uncommitted = (window.uncommitted + character)[
                : _MAX_CACHED_TEXT_LENGTH + 1
            ]
            transition = b"", self._window(uncommitted, survivors)
        if len(window.uncommitted) < _MAX_CACHED_TEXT_LENGTH:
            self._remember(window, character, transition)
        return transition

    def _extend(self, survivors: _Survivors, character: str) -> _Survivors:
        """Find the best path to the new boundary and prune boundaries with no incomplete piece."""
        best_path = None
        best_score = -math.inf
        next_survivors = []
        for prefix, path in survivors:
            piece, (score, first_piece, last_piece, _) = prefix + character, path
            score += self._model.score(last_piece, piece)
            if score > best_score:
                best_path = (score, first_piece or piece, piece, path)
                best_score = score
            if piece in self._model.unfinished:
                next_survivors.append((piece, path))
        return (*next_survivors, ("", best_path))

    def _commit(self, survivors: _Survivors) -> _Step:
        """Commit the pieces in the longest common prefix of all survivor paths."""
        paths = [_pieces(path) for _, path in survivors]
        prefix_length = 0
        for pieces in zip(*paths):
            if len(set(pieces)) > 1:
                break
            prefix_length += 1
        return self._packed(paths[-1][:prefix_length]), self._window(
            "".join(paths[-1][prefix_length:])
        )

    def _window(self, uncommitted: str, survivors: _Survivors | None = None) -> _Window:
        if uncommitted in self._windows:
            return self._windows[uncommitted]
        if survivors is None:
            survivors = (("", _EMPTY_PATH),)
            for character in uncommitted:
                survivors = self._extend(survivors, character)
        window = _Window()
        window.survivors, window.uncommitted = survivors, uncommitted
        if len(uncommitted) <= _MAX_CACHED_TEXT_LENGTH:
            self._windows[uncommitted] = window
        return window

    def _remember(self, window: _Window, character: str, transition: _Step) -> None:
        window[character] = transition
        self._steps += 1
        if self._steps > self._capacity:
            for cached_window in self._windows.values():
                cached_window.clear()
            self._windows, self._steps = {}, 0

    def _packed(self, pieces: list[str]) -> bytes:
        return b"".join([*map(self._model.packed_ids, pieces)])


def _pieces(path: _Path) -> list[str]:
    pieces = []
    while path[3] is not None:
        _, _, piece, path = path
        pieces.append(piece)
    return pieces[::-1]
