"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit of the code has a binary logistic classifier over hashed
byte n-grams (Dietterich and Bakiri, 1995). The predicted language is the one whose codeword
minimises the loss against the classifier margins, with each bit weighted by its accuracy on that
language (Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output
Codes", 2010). Codewords are far apart in Hamming distance, so a few bit errors do not change the
prediction.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import map_column
from tallywatch.llm.columns import unpack_columns, pack_columns
from tallywatch.llm.sampling import bounded_sample, is_sampled

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_OUTPUT_TYPES = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 12
_MAX_CODE_BITS = 63
_STEPS = 120
_LEARNING_RATE = 12.0
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifiers. ``codewords`` and ``reliability`` have one row per language."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def confidences(self, margins: np.ndarray) -> np.ndarray:
        """Return a softmax over the negated per-language losses for each row of margins."""
        losses = np.logaddexp(0, -margins) @ (self.reliability * (self.codewords > 0)).T
        losses += np.logaddexp(0, margins) @ (self.reliability * (self.codewords < 0)).T
        # Two codewords differ in about half of their bits, so doubling rescales the loss to one bit.
        odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    max_texts: int = 6000,
) -> LanguageModel:
    """Fit a model on a sample of at most ``max_texts`` distinct texts, balanced across languages.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no
    languages.
    """
    labelled = docs.filter(
        F.col(lang_column).isNotNull() & _has_letter(text_column)
    ).select(
        F.col(lang_column).alias("lang"),
        F.xxhash64(lang_column, text_column).alias("draw"),
        F.col(text_column).cast("binary").alias("text"),
    )
    counts = labelled.groupBy("lang").agg(F.count_distinct("draw"))
    class_sizes = dict(counts.limit(MAX_LANGUAGES + 1).collect())
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"{lang_column} has more than {MAX_LANGUAGES} values")
    if not class_sizes:
        return LanguageModel([], *[np.zeros((0, 0))] * 4)

    fractions = [max_texts / len(class_sizes) / size for size in class_sizes.values()]
    fraction = F.map_from_arrays(F.lit(list(class_sizes)), F.lit(fractions))[
        F.col("lang")
    ]
    sampled = labelled.filter(is_sampled(fraction)).dropDuplicates(["draw"])
    featurized = sampled.withColumn(
        "text", map_column(F.col("text"), _extract_packed_features, "binary")
    )
    sample = bounded_sample(featurized, F.lit(1.0), max_texts)
    features = np.empty((len(sample), 2**_FEATURE_BITS), np.float32)
    for row, packed in zip(features, sample["text"]):
        row[:] = np.frombuffer(packed.as_py(), np.float16)
    return _fit_classifiers(features, sample["lang"].to_pylist())


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    min_score_gap: float = 0.5,
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``, based on each full text.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``; ties go to the
    language that sorts first. A null text or one without letters is labelled ``und``, scored 0 and
    marked ambiguous, as is every text if the model has no languages. Rows are scored independently,
    so duplicate rows get identical results and empty input gives empty output. Other columns pass
    through unless an output column overwrites them.
    """

    def predict(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        score_gaps = np.full(len(texts), -1.0)
        if model.languages:
            is_valid = np.asarray(texts.is_valid())
            margins = (
                _extract_features(texts.drop_null()) @ model.weights + model.intercepts
            )
            confidences = model.confidences(margins)
            ranked = np.sort(np.pad(confidences, ((0, 0), (1, 0))), axis=1)
            labels[is_valid] = np.array(model.languages, object)[
                confidences.argmax(axis=1)
            ]
            scores[is_valid], score_gaps[is_valid] = (
                ranked[:, -1],
                ranked[:, -1] - ranked[:, -2],
            )
        columns = [pa.array(labels, pa.string()), scores, score_gaps < min_score_gap]
        return pa.StructArray.from_arrays(columns, list(_OUTPUT_TYPES))

    text = F.when(_has_letter(text_column), F.col(text_column).cast("binary"))
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _OUTPUT_TYPES.items()
    )
    predictions = pack_columns(
        docs, verdict=map_column(text, predict, f"struct<{fields}>")
    )
    return unpack_columns(
        predictions, {name: F.col("verdict")[name] for name in _OUTPUT_TYPES}
    )


def make_codewords(n_languages: int) -> np.ndarray:
    """Return a code matrix with one row of 1 and -1 values per language.

    For few languages, use an exhaustive code with one bit per binary split. Otherwise, choose the
    random candidate code with the largest minimum Hamming distance.
    """
    if 2 ** (n_languages - 1) - 1 <= _MAX_CODE_BITS:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2.0 - 1
    codes = np.random.default_rng(0).choice(
        [-1.0, 1.0], (64, n_languages, _MAX_CODE_BITS)
    )
    return min(codes, key=lambda code: np.triu(code @ code.T + _MAX_CODE_BITS, 1).max())


def _fit_classifiers(features: np.ndarray, labels: list[str]) -> LanguageModel:
    """Fit the classifiers for all bits together, using balanced class weights."""
    languages, classes, class_sizes = np.unique(
        np.array(labels, object), False, True, True
    )
    codewords = make_codewords(len(languages))
    targets = codewords[classes].astype(np.float32)
    sample_weights = (1 / len(languages) / class_sizes[classes, None]).astype(
        np.float32
    )
    feature_means = sample_weights[:, 0] @ features
    features -= feature_means
    weights = np.zeros((features.shape[1], codewords.shape[1]), np.float32)
    intercepts = np.zeros(codewords.shape[1], np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(_STEPS):
        signed_margins = targets * (features @ weights + intercepts)
        residuals = sample_weights * targets * (0.5 - 0.5 * np.tanh(signed_margins / 2))
        velocity = (
            _MOMENTUM * velocity + (residuals.T @ features).T - _WEIGHT_DECAY * weights
        )
        weights += _LEARNING_RATE * velocity
        intercepts += residuals.sum(axis=0)

    reliability = np.ones_like(codewords)
    np.add.at(reliability, classes, targets * (features @ weights + intercepts) > 0)
    reliability /= reliability.sum(axis=1, keepdims=True)
    intercepts -= feature_means @ weights
    return LanguageModel(
        list(languages), codewords, reliability, weights.astype(float), intercepts
    )


def _has_letter(text_column: str) -> Column:
    return F.col(text_column).rlike(r"\p{L}")


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in _extract_features(texts).astype(np.float16)],
        pa.binary(),
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of hashed n-gram frequencies, so each row has unit L2 norm."""
    features = np.empty((len(texts), 2**_FEATURE_BITS), np.float32)
    for row, text in zip(features, texts.to_pylist()):
        data = np.frombuffer(b" %b " % text.lower(), np.uint8)
        hashes, row[:] = np.ones(len(data) + 1, np.uint32), 0
        for length in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + data[length:]) * np.uint32(0x9E3779B1)
            row += np.bincount(
                hashes >> np.uint32(32 - _FEATURE_BITS), minlength=len(row)
            )
    return np.sqrt(features / features.sum(axis=1, keepdims=True))
