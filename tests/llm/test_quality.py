"""Test the positive-unlabelled (PU) quality classifier, evaluating it on held-out labels."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from tallywatch.llm import jobs
from tallywatch.llm.quality import QualityParams, fit_quality_model, minimise_risk
from tallywatch.llm.stages import read_corpus_table
from tests.llm.corpora import (
    collect,
    create_df,
    build_edge_case_documents,
    generate_text,
    read_rows,
)


def create_trusted_ids_df(spark, ids):
    return create_df(spark, [(doc_id,) for doc_id in ids], "doc_id long")


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    rows = sorted(jobs.quality_scores(spark, sample_dir).collect())
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        eval_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in eval_rows]) >= 0.95

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(jobs.quality_scores(spark, str(tmp_path)).collect()) == rows


def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark):
    positives = [(100 + i, generate_text(i, 80)) for i in range(700)]
    # Synthetic low-quality texts: all caps with exclamation marks, and a single repeated word.
    negatives = [
        (1000 + i, generate_text(-i, 80).upper().replace(" ", "!! "))
        for i in range(150)
    ]
    negatives += [(2000 + i, f"w{1000 + i} " * 60) for i in range(150)]
    docs_df = create_df(spark, build_edge_case_documents() + positives + negatives)
    params = QualityParams(max_trusted=200, texts_per_shard=400)
    model = fit_quality_model(
        docs_df,
        create_trusted_ids_df(spark, [None, 1, 100, *range(100, 400)]),
        params=params,
    )
    scores = dict(
        collect(
            docs_df.withColumn("score", model.score(F.col("text"))), "doc_id", "score"
        )
    )
    assert abs(model.prior - 0.7) < 0.05
    assert np.mean([scores[doc_id] >= 0.3 for doc_id, _ in positives]) > 0.98
    assert all(scores[doc_id] < 0.3 for doc_id, _ in negatives)
    assert scores[1] == scores[2] == scores[3] == 0 and scores[2**62] > 0.5


def test_negative_class_risk_is_bounded_below():
    positives = np.tile([0.0, 1.0], (50, 1))
    unlabelled = np.vstack([positives, np.tile([3.0, 1.0], (50, 1))])
    weights = minimise_risk(positives, unlabelled, prior=0.8)
    positive_mean, unlabelled_mean = (
        np.mean(1 / (1 + np.exp(-x @ weights))) for x in (positives, unlabelled)
    )
    # Without the non-negativity constraint, this overestimated prior would drive the risk to -0.3.
    assert unlabelled_mean - 0.8 * positive_mean > -0.1


def test_defaults_to_neutral_score_without_trusted_documents(spark):
    model = fit_quality_model(create_df(spark, []), create_trusted_ids_df(spark, []))
    scores = (
        create_df(spark, [(1, "a"), (2, None)])
        .select(model.score(F.col("text")))
        .collect()
    )
    assert scores == [(0.5,), (0.0,)]
