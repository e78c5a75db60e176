"""Remove duplicate word sequences, using a count-min sketch as a prefilter.

The first pass sketches every word window and merges the sketches. The second pass computes 128-bit
digests only for the windows estimated to repeat, and groups them by digest. The sketch never
underestimates, so there are no false negatives, and grouping eliminates its false positives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm import count_min, repeats
from tallywatch.llm.batches import map_column
from tallywatch.llm.blocks import BUCKETED_RECORDS_SCHEMA, Block
from tallywatch.llm.columns import unpack_columns
from tallywatch.llm.hashing import range_digests, window_hashes

_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])


def remove_repeated_windows(
    docs: DataFrame,
    text_column: str = "text",
    window_words: int = 35,
    cells_per_window: float = count_min.CELLS_PER_ITEM,
) -> DataFrame:
    """Remove every word covered by a word window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including those within a single document, and duplicates are detected on the original
    input. The remaining text keeps its formatting. Adds the columns ``n_words``, ``n_removed`` and
    ``removed_spans`` (zero-based word positions, end exclusive). ``cells_per_window`` controls the
    sketch size and never affects the result.

    Null text stays null and has a word count of 0. Texts shorter than one window are unchanged.
    Duplicate rows count as repeats of each other, and empty input produces empty output. Texts are
    never truncated, and other columns pass through unless an output column overwrites them.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    corpus = repeats.assign_document_addresses(docs, text_column)
    n_buckets = corpus.buckets

    def digest_candidates(block: Block, estimates: pa.Table) -> pa.Table:
        hashes, counts = window_hashes(block.texts, window_words)
        candidate_masks = np.split(
            count_min.may_repeat(hashes, estimates, n_buckets), np.cumsum(counts)
        )
        records = [
            _digest_windows(text, offset, np.flatnonzero(mask), window_words)
            for text, offset, mask in zip(block.texts, block.offsets, candidate_masks)
        ]
        return repeats.pack_by_digest(block.number, np.concatenate(records), n_buckets)

    estimates_df = count_min.estimate_repeats(
        corpus,
        lambda block: window_hashes(block.texts, window_words)[0],
        cells_per_window,
    )
    candidates_df = corpus.revisit(
        estimates_df, digest_candidates, BUCKETED_RECORDS_SCHEMA
    )
    starts_df = repeats.filter_repeated(candidates_df, repeats.WINDOW_DTYPE, "offset")
    removal_result = map_column(
        F.struct(F.col("text").cast("binary").alias("text"), "spans"),
        _remove_word_spans,
        "struct<text: binary, n_words: long, n_removed: long>",
    )
    return unpack_columns(
        repeats.with_spans(corpus, starts_df, window_words).withColumn(
            "cut", removal_result
        ),
        {
            text_column: F.col("cut.text").cast("string"),
            "n_words": F.col("cut.n_words"),
            "n_removed": F.col("cut.n_removed"),
            "removed_spans": F.col("spans"),
        },
    )


def _find_word_starts(text: bytes) -> np.ndarray:
    """Return the start byte offset of each word, followed by the sentinel ``len(text) + 1``."""
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text) + 1)


def _digest_windows(
    text: bytes, offset: int, positions: np.ndarray, width: int
) -> np.ndarray:
    """Return digest records for the windows that start at the given word positions.

    A text has fewer words than addresses, so ``offset + positions`` stays within its address range.
    """
    normalised = b" ".join(text.split()) if len(positions) else b""
    word_starts = _find_word_starts(normalised)
    digests = range_digests(
        normalised, word_starts[positions], word_starts[positions + width] - 1
    )
    return repeats.windows(digests, offset + positions)


def _remove_word_spans(rows: pa.StructArray) -> pa.StructArray:
    results = []
    for row in rows.to_pylist():
        text, word_starts = row["text"], _find_word_starts(row["text"] or b"")
        span_bounds = [
            bound for span in row["spans"] for bound in (span["start"], span["end"])
        ]
        if span_bounds:
            keep_bounds = [0, *word_starts[span_bounds].tolist(), len(text)]
            text = b"".join(
                text[start:end]
                for start, end in zip(keep_bounds[::2], keep_bounds[1::2])
            )
        results.append(
            (text, len(word_starts) - 1, sum(span_bounds[1::2]) - sum(span_bounds[::2]))
        )
    fields = {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(results, pa.struct(fields))
