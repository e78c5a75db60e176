"""Encode text to SentencePiece token ids and decode token ids to text.

Encoding uses a streaming Viterbi search (``viterbi``) and produces the same ids as the
SentencePiece library for both unigram and BPE models. Both operations are row-wise and need no
shuffle, so duplicate rows get identical results and empty input produces empty output.
"""

import gc
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.llm.batches import list_array, map_column
from tallywatch.llm.lockstep import VectorizedWordEncoder
from tallywatch.llm.piece_model import PieceModel
from tallywatch.llm.viterbi import StreamingViterbi

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"


def read_model(path: str | None = None) -> bytes:
    """Read a model file, by default from ``TOKENIZER_DIR``. The bytes are shipped in task closures."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a SentencePiece model, or set TOKENIZER_DIR")
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
    ).read_bytes()


def encode(text: Column | str, model_bytes: bytes) -> Column:
    """Encode text of any length to token ids, without adding control tokens.

    Null input returns null, and an empty string returns an empty array. Strings such as ``<s>``
    are treated as ordinary text.
    """
    codec = _Codec(model_bytes)
    return map_column(
        _to_column(text).cast("binary"), codec.encode, "array<int>", codec.release
    )


def decode(ids: Column | str, model_bytes: bytes) -> Column:
    """Decode token ids to text.

    Null input returns null, and null or out-of-vocabulary ids decode as the unknown piece.

    This inverts ``encode`` up to the model's normalisation. SentencePiece represents a space as
    U+2581, so a literal U+2581 is decoded as a space.
    """
    return map_column(_to_column(ids), _Codec(model_bytes).decode, "string")


def round_trip(text: Column | str, model_bytes: bytes) -> Column:
    """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""
    codec = _Codec(model_bytes)
    result_type = "struct<ids: array<int>, decoded: string>"
    return map_column(
        _to_column(text).cast("binary"), codec.round_trip, result_type, codec.release
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


class _Codec:
    """Serialisable tokenizer that holds the model bytes and builds lookup tables lazily in each task."""

    def __init__(self, model_bytes: bytes):
        self._model_file = model_bytes

    def encode(self, texts: pa.Array) -> pa.Array:
        normalised = [self._model.normalize(text or b"") for text in texts.to_pylist()]
        words, word_counts = self._split(normalised)
        word_dict = words.dictionary_encode()
        packed_ids = list_array(
            self._search.encode(word_dict.dictionary).take(word_dict.indices),
            word_counts,
        )
        encoded = [
            self._unpack(ids) for ids in pc.binary_join(packed_ids, b"").to_pylist()
        ]
        id_lists = list_array(np.concatenate(encoded), [len(ids) for ids in encoded])
        return pc.if_else(texts.is_valid(), id_lists, None)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        pieces = list_array(
            self._surfaces.take(ids), id_lists.value_lengths().fill_null(0).to_numpy()
        )
        prefix = b" " if self._model.adds_leading_space else b""
        texts = [
            text.removeprefix(prefix).decode(errors="replace")
            for text in pc.binary_join(pieces, b"").to_pylist()
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def release(self) -> None:
        """Free the cached encoder and model.

        Search states form reference cycles, so they would otherwise stay in memory in a reused
        Python worker.
        """
        vars(self).pop("_search", None)
        vars(self).pop("_model", None)
        gc.collect()
        pa.default_memory_pool().release_unused()

    def _split(self, texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts at boundaries that no piece can span, returning the words and per-text counts.

        All Viterbi paths converge at these boundaries, so each distinct word is encoded only once.
        """
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._model.is_unspanned.take(
            data[:-1] * np.uint16(256) + data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, np.diff(np.searchsorted(word_offsets, text_offsets))

    def _unpack(self, packed_ids: bytes) -> np.ndarray:
        ids = np.frombuffer(packed_ids, np.int32)
        # Collapse consecutive unknown characters into a single unknown piece.
        is_unknown = ids == self._model.unknown_id
        return (
            np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))
            if is_unknown.any()
            else ids
        )

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel(self._model_file)

    @cached_property
    def _search(self) -> VectorizedWordEncoder:
        return VectorizedWordEncoder(StreamingViterbi(self._model))

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces(), pa.binary())
