"""Test language identification, evaluating accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from tallywatch.llm import jobs
from tallywatch.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    make_codewords,
)
from tests.llm.corpora import collect, create_df, read_rows

SCHEMA = "doc_id long, text string, lang string"


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    rows = jobs.document_languages(spark, sample_dir).collect()
    languages = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_handles_edge_case_and_mixed_language_texts(spark):
    # Train on two synthetic languages.
    train_rows = [(i, "kiki " * i, "ki") for i in range(1, 20)] + [(None, "kiki", None)]
    train_rows += [(i, "lolo " * i, "lo") for i in range(1, 20)] + [
        (1, "123", "digits")
    ] * 2
    model = fit_language_model(
        create_df(spark, train_rows + [(2, None, "none")], SCHEMA)
    )
    texts = [
        None,
        "",
        "12 ?!",
        "KIKI kiki",
        "kiki " * 9 + "lolo " * 200_000,
        "kiki lolo " * 9,
    ]
    docs_df = create_df(
        spark, [(i, text, "ki") for i, text in enumerate(texts)], SCHEMA
    )
    actual = collect(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "ambiguous", "score"
    )
    assert model.languages == ["ki", "lo"]
    assert actual[:3] == [(i, "und", True, 0.0) for i in range(3)]
    assert [row[1:3] for row in actual[3:5]] == [
        ("ki", False),
        ("lo", False),
    ] and actual[5][2]


def test_handles_empty_and_single_language_training_sets(spark):
    docs_df = create_df(spark, [(1, "a", "xx")] * 2, SCHEMA)
    empty_df = create_df(spark, [], SCHEMA)
    empty_model = fit_language_model(empty_df)
    single_lang_model = fit_language_model(docs_df)
    assert (
        collect(identify_languages(docs_df, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert (
        collect(identify_languages(docs_df, single_lang_model), "lang_pred", "score")
        == [("xx", 1.0)] * 2
    )
    assert identify_languages(empty_df, single_lang_model).collect() == []


@pytest.mark.parametrize("n_languages, wrong_bits", [(4, 1), (7, 15), (40, 8)])
def test_decoding_corrects_bit_errors(n_languages, wrong_bits):
    codewords = make_codewords(n_languages)
    model = LanguageModel([], codewords, np.full(codewords.shape, 0.1), None, None)
    margins = 3 * codewords
    margins[:, :wrong_bits] *= -1
    assert model.confidences(margins).argmax(axis=1).tolist() == list(
        range(n_languages)
    )


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[2.0, -2.0, -2.0]])
    model = LanguageModel([], codewords, np.array([[0.8, 0.1, 0.1]] * 2), None, None)
    assert model.confidences(margins).argmax() == 0
