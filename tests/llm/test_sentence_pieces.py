"""Test streaming Viterbi tokenization for SentencePiece parity and lossless round trips."""

import struct
from array import array

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm import jobs, sentence_pieces
from tallywatch.llm.piece_model import PieceModel
from tallywatch.llm.viterbi import StreamingViterbi
from tests.llm.corpora import (
    collect,
    create_df,
    build_edge_case_documents,
    sort_rows,
    read_rows,
)

# Synthetic vocabulary whose scores sum without floating-point error and often produce ties.
PIECE_SCORES = {
    "▁": -2,
    "a": -3,
    "b": -3.5,
    "aa": -4,
    "ab": -5.25,
    "▁a": -4.5,
    "bab": -7,
    "▁abab": -9,
}


def build_model_file(model_type):
    """Serialize ``PIECE_SCORES`` as a SentencePiece model protobuf without byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in PIECE_SCORES.items()),
    ]
    return b"".join(pieces) + encode_field(2, bytes([0x18, model_type]))


class EncoderPair:
    """The reference SentencePiece encoder and our streaming encoder for the same model."""

    def __init__(self, model_proto, **options):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.model = PieceModel(model_proto)
        self.search = StreamingViterbi(self.model, **options)

    def agree_on(self, text):
        token_ids = array("i", self.search.encode(self.model.normalize(text)))
        return token_ids.tolist() == self.library.encode(text)


@pytest.fixture(scope="module")
def public():
    return EncoderPair(sentence_pieces.read_model())


@settings(deadline=None, max_examples=300)
@given(st.one_of(st.text(), st.text(" \n▁the-=.é", max_size=200)))
def test_public_model_token_ids_match_reference(public, text):
    assert public.agree_on(text)


def test_long_repeated_sequences_match_reference(public):
    assert all(
        public.agree_on(unit * 1001) for unit in (" ", "a", "-", "ab", "的", "𝔘")
    )


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@given(text=st.text("aab ", max_size=80))
def test_small_models_match_reference_with_cache_eviction(model_type, text):
    assert EncoderPair(build_model_file(model_type), max_remembered_steps=5).agree_on(
        text
    )


def test_retains_viterbi_paths_until_convergence():
    encoders = EncoderPair(build_model_file(1))
    assert encoders.agree_on("b" + "a" * 20_001 + "b") and encoders.agree_on(
        "b" + "a" * 20_000
    )


def test_edge_case_rows_round_trip(spark, public):
    rows = build_edge_case_documents() + [
        (20, "  <s> </s> <0x41> "),
        (21, f"a {'b' * 9999}{' ' * 300}c"),
    ]
    model_proto = sentence_pieces.read_model()
    result_df = create_df(spark, rows).withColumn(
        "ids", sentence_pieces.encode("text", model_proto)
    )
    result_df = result_df.withColumn("back", sentence_pieces.decode("ids", model_proto))
    expected = [
        (None if text is None else public.library.encode(text), text)
        for _, text in rows
    ]
    assert collect(result_df, "ids", "back") == sort_rows(expected)


def test_handles_unknown_characters_and_invalid_token_ids(spark):
    model_proto = build_model_file(1)
    df = spark.createDataFrame(
        [("a??b", [2, None, 99, -1])], "text string, ids array<int>"
    )
    codec_cols = sentence_pieces.encode("text", model_proto), sentence_pieces.decode(
        "ids", model_proto
    )
    assert df.select(*codec_cols).first() == (
        EncoderPair(model_proto).library.encode("a??b"),
        "a ⁇  ⁇  ⁇ ",
    )
    assert df.limit(0).select(*codec_cols).collect() == []


def test_job_tokenizes_full_documents(spark, small_dir, public):
    texts = dict(read_rows(small_dir, "documents", "doc_id", "text"))
    rows = jobs.sentencepiece_tokens(spark, small_dir).collect()
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: public.library.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_rejects_unsupported_model_types():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(build_model_file(3))
