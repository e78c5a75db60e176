"""Load a SentencePiece model file and expose it as lattice scores for Viterbi search.

A unigram model scores each piece independently. A BPE model is defined by merges instead, but its
segmentation is the only one in which every pair of adjacent pieces is also produced by applying the
merges to that pair in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
Scoring such pairs as 0 and all others as negative infinity lets Viterbi recover that segmentation.
"""

import math
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import sentencepiece

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECE_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_PAIR_CACHE_SIZE = 2**16
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "


class PieceModel:
    """A unigram or BPE vocabulary. ``sentencepiece`` is only used to load it and normalise text."""

    def __init__(self, model_proto: bytes):
        fields = list(_iter_proto_fields(model_proto))
        trainer_spec = b"".join(
            value for number, value in fields if number == _TRAINER_FIELD
        )
        self._kinds = [
            _parse_piece_type(value)
            for number, value in fields
            if number == _PIECE_FIELD
        ]
        if _parse_piece_type(trainer_spec) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")
        if not set(self._kinds) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        self._is_bpe = _parse_piece_type(trainer_spec) == _BPE

        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.normalize = processor.normalize
        self.unknown_id = processor.unk_id()
        self.adds_leading_space = processor.normalize("a").startswith(SPACE_MARK)
        self._pieces = processor.id_to_piece(list(range(len(self._kinds))))
        piece_ids = self._of_kind(_NORMAL)
        self._byte_ids = self._of_kind(_BYTE)
        self._packed = {
            piece: array("i", [index]).tobytes() for piece, index in piece_ids.items()
        }
        self._scores = {
            piece: processor.get_score(index) for piece, index in piece_ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self.unfinished = {
            piece[:end] for piece in piece_ids for end in range(1, len(piece))
        }
        self.is_unspanned = _splittable_byte_pairs(piece_ids)
        self._is_stable = lru_cache(_PAIR_CACHE_SIZE)(self._merges_back)

    def score(self, previous: str, piece: str) -> float:
        """Return the score of ``piece`` after ``previous``, which is empty at the start of a text."""
        if len(piece) > 1 and piece not in self._scores:
            return -math.inf
        if not self._is_bpe:
            return self._scores.get(piece, self._unknown_score)
        return 0.0 if self._is_stable(previous, piece) else -math.inf

    def packed_ids(self, piece: str) -> bytes:
        """Return a piece's packed 32-bit id. Unknown characters use byte fallback if available."""
        if piece in self._packed:
            return self._packed[piece]
        ids = [self._byte_ids.get(f"<0x{byte:02X}>") for byte in piece.encode()]
        return array("i", ids if self._byte_ids else [self.unknown_id]).tobytes()

    def surfaces(self) -> list[bytes]:
        """Return the surface form of each piece, indexed by id."""
        decoders = {
            _NORMAL: lambda piece: piece.replace(SPACE_MARK, " ").encode(),
            _UNKNOWN: lambda piece: _UNKNOWN_SURFACE.encode(),
            _CONTROL: lambda piece: b"",
            _BYTE: lambda piece: bytes.fromhex(piece[3:5]),
        }
        return [
            decoders[piece_type](piece)
            for piece_type, piece in zip(self._kinds, self._pieces)
        ]

    def _of_kind(self, target_type: int) -> dict[str, int]:
        return {
            self._pieces[index]: index
            for index, piece_type in enumerate(self._kinds)
            if piece_type == target_type
        }

    def _merges_back(self, previous: str, piece: str) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) reproduce these pieces."""
        symbols = list(previous + piece)
        get_score = self._scores.get
        no_merge = -math.inf
        merge_scores = [
            get_score(left + right, no_merge) for left, right in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            index = merge_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del merge_scores[index]
            for adjacent in (index - 1, index):
                if 0 <= adjacent < len(merge_scores):
                    merge_scores[adjacent] = get_score(
                        symbols[adjacent] + symbols[adjacent + 1], no_merge
                    )
        return symbols == ([previous, piece] if previous else [piece])


def _splittable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that never occur within a piece or a UTF-8 character."""
    data = np.frombuffer(b"\xff".join(piece.encode() for piece in pieces), np.uint8)
    is_splittable = np.ones((256, 256), bool)
    is_splittable[data[:-1], data[1:]] = is_splittable[:, 0x80:0xC0] = False
    return is_splittable


def _parse_piece_type(message: bytes) -> int:
    return dict(_iter_proto_fields(message)).get(_TYPE_FIELD, 1)


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            fixed_size = {1: 8, 5: 4}.get(tag & 7)
            size, start = (
                (fixed_size, position)
                if fixed_size
                else _read_varint(message, position)
            )
            value = message[start : start + size]
            position = start + size
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
