"""Text quality classifier trained with positive-unlabelled (PU) learning.

Trusted texts are the positives; no negative labels are needed. Each text is summarised by a few
statistics, and its features measure how far each falls outside the trusted texts' reference range.
The *class prior*, the fraction of good texts, is estimated from the full corpus (Garg et al.,
"Mixture Proportion Estimation and PU Learning", 2021). A linear model then minimises the
non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017). Training uses every unlabelled text: the corpus is hash-partitioned into shards, one model
is fitted per shard against the trusted texts, and the weights are averaged.
"""

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import map_column
from tallywatch.llm.sampling import bounded_sample
from tallywatch.llm.storage import store

# Byte classes whose frequencies are used as statistics: uppercase letters, digits, common
# punctuation, exclamation and question marks, other ASCII symbols, and newlines.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES],
    float,
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 5
# Smooth ratios with this many ordinary pseudo-words, so short texts do not get extreme values.
_SHRINKAGE_WORDS = 10
_DIVERSITY_WINDOW_WORDS = 64

# The reference range of a statistic excludes this fraction of the trusted texts in each tail.
_TAIL_QUANTILE = 0.02
_MIN_SCALE = 0.03
_ANOMALY_SCORE_BINS = 256
_LEARNING_RATE, _STEPS = 0.1, 300
# L2 penalty, divided by the number of trusted texts: a small sample says little about how much
# good texts vary, so it is regularised more strongly.
_CONFIDENCE_PENALTY = 0.15


@dataclass(frozen=True)
class QualityParams:
    """Training parameters. ``max_trusted`` caps the trusted sample; ``prior`` overrides the estimate."""

    max_trusted: int = 20_000
    texts_per_shard: int = 20_000
    prior: float | None = None


@dataclass(frozen=True)
class ReferenceRange:
    """Bounds of each statistic on trusted texts. The range width is used to normalise distances."""

    low: np.ndarray
    high: np.ndarray

    def distances(self, statistics: np.ndarray) -> np.ndarray:
        """Return the log-scaled distance of each statistic below and above its range."""
        scale = np.maximum(self.high - self.low, _MIN_SCALE)
        deviations = np.hstack(
            [(self.low - statistics) / scale, (statistics - self.high) / scale]
        )
        return np.log1p(np.maximum(deviations, 0))


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. The last weight is the intercept."""

    usual: ReferenceRange
    weights: np.ndarray
    prior: float

    def score(self, text: Column) -> Column:
        """Return a quality score from 0 to 1, where higher is better. Null and blank texts score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            statistics = _compute_batch_statistics(texts)
            scores = np.zeros(len(texts))
            margins = (
                _design_matrix(self.usual, _statistics_matrix(statistics))
                @ self.weights
            )
            scores[np.asarray(statistics.is_valid())] = _sigmoid(margins)
            return pa.array(scores)

        return map_column(text.cast("binary"), score_batch, "double")


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    params: QualityParams = QualityParams(),
) -> QualityModel:
    """Fit a classifier with all ``docs`` as unlabelled and those in ``trusted_ids`` as positives.

    Texts are never truncated, and null or blank texts are excluded from training. Duplicate rows
    count once, and a null id is never trusted. If there are no trusted texts, as with empty input,
    the model is neutral and scores every non-blank text 0.5. Other columns are ignored.
    """
    statistics = map_column(
        F.col(text_column).cast("binary"), _compute_batch_statistics, "array<float>"
    )
    statistics_df = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(id_column, text_column).alias("draw"),
        statistics.alias("statistics"),
    )
    corpus_df = store(
        statistics_df.filter(F.col("statistics").isNotNull()).distinct(),
        "text-statistics",
    )
    trusted_df = corpus_df.join(
        trusted_ids.select(F.col(id_column).alias("id")), "id", "left_semi"
    )
    sample_fraction = F.lit(params.max_trusted / max(trusted_df.count(), 1))
    positives = _statistics_matrix(
        bounded_sample(trusted_df, sample_fraction, params.max_trusted)["statistics"]
    )
    if not len(positives):
        zeros = np.zeros(_NUM_STATISTICS)
        return QualityModel(
            ReferenceRange(zeros, zeros), np.zeros(2 * _NUM_STATISTICS + 1), 0.5
        )

    reference_range = ReferenceRange(
        *np.quantile(positives, [_TAIL_QUANTILE, 1 - _TAIL_QUANTILE], axis=0)
    )
    prior = params.prior or _estimate_prior(corpus_df, positives, reference_range)

    def fit_shard(shard: pa.Table) -> pa.Table:
        unlabelled = _design_matrix(
            reference_range, _statistics_matrix(shard.sort_by("draw")["statistics"])
        )
        weights = minimise_risk(
            _design_matrix(reference_range, positives), unlabelled, prior
        )
        return pa.table(
            {"index": np.arange(len(weights)), "total": weights * len(shard)}
        )

    n_texts = corpus_df.count()
    shard_id = F.pmod(
        F.xxhash64("draw"), F.lit(math.ceil(n_texts / params.texts_per_shard))
    )
    totals_df = (
        corpus_df.select(shard_id.alias("shard"), "draw", "statistics")
        .groupBy("shard")
        .applyInArrow(fit_shard, "index long, total double")
        .groupBy("index")
        .agg(F.sum("total").alias("total"))
    )
    return QualityModel(
        reference_range,
        totals_df.toArrow().sort_by("index")["total"].to_numpy() / n_texts,
        prior,
    )


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit linear weights with Adam to minimise the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the unlabelled risk minus the prior-weighted contribution of the
    positives. A value below zero indicates overfitting, so that step performs gradient ascent on it
    instead. The last feature is the constant 1; the others are distances, whose weights are clipped
    at 0 so that they can only lower a score.
    """
    weights = np.append(-np.ones(positives.shape[1] - 1), 1.0)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        positive_score, positive_grad = _mean_score_and_gradient(positives, weights)
        unlabelled_score, unlabelled_grad = _mean_score_and_gradient(
            unlabelled, weights
        )
        negative_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_score - prior * positive_score >= 0:
            gradient = (
                negative_grad
                - prior * positive_grad
                + _CONFIDENCE_PENALTY / len(positives) * weights
            )
        else:
            gradient = -negative_grad
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        weights -= _LEARNING_RATE * first_moment / (1 - 0.9**step) / gradient_rms
        weights[:-1] = np.minimum(weights[:-1], 0)
    return weights


def _estimate_prior(
    corpus_df: DataFrame, positives: np.ndarray, reference_range: ReferenceRange
) -> float:
    """Estimate the class prior as the ratio of the corpus and trusted CDFs of the anomaly score.

    Few texts with a low anomaly score are bad, so the ratio there approximates the prior. It is
    evaluated at the score threshold that minimises its upper confidence bound.
    """

    def to_bins(statistics: np.ndarray) -> np.ndarray:
        anomaly_scores = reference_range.distances(statistics).sum(axis=1)
        return (anomaly_scores / (1 + anomaly_scores) * _ANOMALY_SCORE_BINS).astype(
            np.int64
        )

    bin_index = map_column(
        F.col("statistics"),
        lambda batch: pa.array(to_bins(_statistics_matrix(batch))),
        "long",
    )
    histogram = (
        corpus_df.select(bin_index.alias("bin")).groupBy("bin").count().toArrow()
    )
    unlabelled_cumsum = np.cumsum(
        np.bincount(histogram["bin"], histogram["count"], _ANOMALY_SCORE_BINS)
    )
    trusted_cumsum = np.cumsum(
        np.bincount(to_bins(positives), minlength=_ANOMALY_SCORE_BINS)
    )
    unlabelled_cdf = unlabelled_cumsum[trusted_cumsum > 0] / unlabelled_cumsum[-1]
    trusted_cdf = trusted_cumsum[trusted_cumsum > 0] / trusted_cumsum[-1]
    error_margin = 1 / math.sqrt(unlabelled_cumsum[-1]) + 1 / math.sqrt(
        trusted_cumsum[-1]
    )
    best_index = np.argmin((unlabelled_cdf + error_margin) / trusted_cdf)
    return min(float(unlabelled_cdf[best_index] / trusted_cdf[best_index]), 1.0)


def _mean_score_and_gradient(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score and its gradient with respect to the weights."""
    scores = _sigmoid(features @ weights)
    return scores.mean(), (scores * (1 - scores)) @ features / len(features)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _design_matrix(
    reference_range: ReferenceRange, statistics: np.ndarray
) -> np.ndarray:
    return np.column_stack(
        [reference_range.distances(statistics), np.ones(len(statistics))]
    )


def _statistics_matrix(statistics: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(statistics)
        .to_numpy()
        .reshape(-1, _NUM_STATISTICS)
        .astype(float)
    )


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_text_statistics(text or b"") for text in texts.to_pylist()],
        pa.list_(pa.float32()),
    )


def _compute_text_statistics(text: bytes) -> list[float] | None:
    """Compute the statistics of a text, or return None if it has no words.

    The statistics are the byte-class frequencies, three repetition ratios, the ratio of
    punctuation-only words, and the log of the mean bytes per word.
    """
    words = text.split()
    if not words:
        return None
    n_words = len(words) + _SHRINKAGE_WORDS
    n_bytes = len(text) + 6 * _SHRINKAGE_WORDS
    class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    windows = [
        words[i : i + _DIVERSITY_WINDOW_WORDS]
        for i in range(0, len(words), _DIVERSITY_WINDOW_WORDS)
    ]
    adjacent_repeats = sum(map(operator.eq, words, words[1:]))
    repeated_words = sum(len(window) - len(set(window)) for window in windows)
    repeated_bigrams = sum(
        len(window) - 1 - len(set(zip(window, window[1:]))) for window in windows
    )
    punctuation_only = len(words) - len(
        text.translate(None, string.punctuation.encode()).split()
    )
    ratios = [
        count / n_words
        for count in (
            adjacent_repeats,
            repeated_words,
            repeated_bigrams,
            punctuation_only,
        )
    ]
    return [*(class_counts / n_bytes), *ratios, math.log(n_bytes / n_words)]
