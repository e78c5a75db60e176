"""Exact substring deduplication using a distributed suffix array.

A byte-level suffix array would be many times larger than the corpus, so it is built over phrases
instead. The result is still exact:

1. Texts are split into phrases by content-defined chunking (``phrases``). Each phrase is a symbol.
2. A unique phrase terminates any match, so runs of unique phrases collapse to a single separator.
3. The difference cover algorithm sorts the suffixes (``suffix_array``). A suffix starts a repeat if
   its longest common prefix (LCP) with an adjacent suffix is long enough.
4. Repeats can start and end mid-phrase. The LCPs narrow these edges down to a few candidate
   windows, which are then verified to find the exact byte boundaries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm import phrases, repeats
from tallywatch.llm.batches import list_array, concat_ranges
from tallywatch.llm.blocks import BUCKETED_RECORDS_SCHEMA, Block, Corpus, unpack
from tallywatch.llm.columns import unpack_columns
from tallywatch.llm.hashing import range_digests
from tallywatch.llm.phrases import PHRASE_DTYPE
from tallywatch.llm.storage import store, store_result
from tallywatch.llm.suffix_array import sort_suffixes

_STRINGS_SCHEMA = "string long, symbols array<long>, depths array<long>, records binary"
_CANDIDATE_FIELDS = (
    "phrase: long, context: long, first: long, last: long, is_open: boolean"
)
_MATCHES_SCHEMA = (
    f"block long, records binary, candidates array<struct<{_CANDIDATE_FIELDS}>>"
)
# Only text with a very short period has this many phrase boundaries in one window. Capping the
# comparison depth bounds the size of its suffixes; their windows fall back to exact verification.
_MAX_DEPTH = 27


def remove_repeated_bytes(
    docs_df: DataFrame, text_column: str = "text", min_bytes: int = 400
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are read as UTF-8 and matches never cross document boundaries. All occurrences are
    removed, including overlapping ones within a document, and duplicates are detected on the
    original input only. Adds the columns ``removed_spans`` (maximal byte ranges, zero-based and
    end-exclusive) and ``kept_bytes``, which is binary because a span can end mid-character.

    Null text is treated as empty. Identical rows count as duplicates of each other, and empty input
    gives an empty result. Texts are never truncated, and other columns pass through unless an
    output column overwrites them.
    """
    if min_bytes < 4:
        raise ValueError("min_bytes must be at least 4")
    # Any substring of 4 * spacing bytes contains a complete phrase.
    spacing = min(min_bytes // 4, phrases.MAX_SPACING)
    corpus = repeats.assign_document_addresses(docs_df, text_column)
    matches_df = store_result(
        lambda: _find_suffix_matches(corpus, min_bytes, spacing), "suffix-verdicts"
    )
    window_starts_df = matches_df.select("block", "records").union(
        _verify_edge_windows(corpus, matches_df, min_bytes)
    )
    return unpack_columns(
        repeats.with_spans(corpus, window_starts_df, min_bytes),
        {
            text_column: F.col("text"),
            "removed_spans": F.col("spans"),
            "kept_bytes": _kept_bytes(),
        },
    )


def _find_suffix_matches(corpus: Corpus, min_bytes: int, spacing: int) -> DataFrame:
    """Use the suffix array to find each block's confirmed and candidate duplicate windows."""

    def classify_block(string_table: pa.Table, suffixes: pa.Table) -> pa.Table:
        return _classify_suffixes(string_table, suffixes, min_bytes, spacing)

    strings_df = store(
        _build_phrase_strings(corpus, min_bytes, spacing), "phrase-strings"
    )
    return (
        strings_df.select("string", "records")
        .groupBy("string")
        .cogroup(sort_suffixes(strings_df).drop("rank").groupBy("string"))
        .applyInArrow(classify_block, _MATCHES_SCHEMA)
    )


def _build_phrase_strings(corpus: Corpus, min_bytes: int, spacing: int) -> DataFrame:
    """Build one symbol string per block, along with the phrase record for each symbol."""
    num_buckets = corpus.buckets

    def extract_phrases(block: Block) -> pa.Table:
        phrases_per_text = [
            phrases.split_phrases(text, offset, spacing)
            for text, offset in zip(block.texts, block.offsets)
            if len(text) >= min_bytes
        ]
        records = np.concatenate([np.empty(0, PHRASE_DTYPE), *phrases_per_text])
        return repeats.pack_by_digest(block.number, records, num_buckets)

    def encode_block(repeated_phrases: pa.Table) -> pa.Table:
        return _build_symbol_string(repeated_phrases, min_bytes, spacing)

    repeated_df = repeats.filter_repeated(
        corpus.scan(extract_phrases, BUCKETED_RECORDS_SCHEMA), PHRASE_DTYPE
    )
    return repeated_df.groupBy("block").applyInArrow(encode_block, _STRINGS_SCHEMA)


def _build_symbol_string(
    repeated_phrases: pa.Table, min_bytes: int, spacing: int
) -> pa.Table:
    """Encode a block's repeated phrases in offset order, with a zero separator at each gap."""
    records = unpack(repeated_phrases, PHRASE_DTYPE)
    records = records[np.unique(records["offset"], return_index=True)[1]]
    offsets = records["offset"].astype(np.int64)
    indices = np.arange(len(records))
    gap_indices = np.flatnonzero(np.diff(offsets) != records["step"][:-1]) + 1
    run_ends = np.append(gap_indices, len(records))[
        np.searchsorted(gap_indices, indices, side="right")
    ]
    window_ends = (
        np.searchsorted(
            phrases.phrase_end_offsets(records, spacing), offsets + min_bytes
        )
        + 1
    )
    symbols = (records["digest"][:, 0] >> np.uint64(2)).astype(np.int64) + 1
    depths = np.minimum(np.minimum(window_ends, run_ends) - indices, _MAX_DEPTH)
    lengths = [len(records) + len(gap_indices)]
    return pa.table(
        {
            "string": repeated_phrases["block"][:1],
            "symbols": list_array(np.insert(symbols, gap_indices, 0), lengths),
            "depths": list_array(np.insert(depths, gap_indices, 0), lengths),
            "records": [
                np.insert(records, gap_indices, np.zeros((), PHRASE_DTYPE)).tobytes()
            ],
        }
    )


def _classify_suffixes(
    string_table: pa.Table, suffixes: pa.Table, min_bytes: int, spacing: int
) -> pa.Table:
    """Derive confirmed and candidate duplicate windows from the suffix LCPs.

    Each window is assigned to the first phrase boundary it contains. It can be a duplicate only if
    it ends before the first phrase that the suffix at that boundary shares with no other suffix.
    Candidates are *open* if they would remove bytes that the confirmed windows do not cover. When
    complete phrases span all of a boundary's windows, their hash is the boundary's ``context``.
    Boundaries with the same context have identical windows.
    """
    records = unpack(string_table, PHRASE_DTYPE)
    lcp = np.zeros(len(records), np.int64)
    np.maximum.at(lcp, suffixes["position"].to_numpy(), suffixes["shared"].to_numpy())
    match_indices = np.flatnonzero(lcp)
    lcp = lcp[lcp > 0]
    first_phrases = records[match_indices]
    last_phrases = records[match_indices + lcp - 1]
    boundaries = first_phrases["offset"].astype(np.int64)
    last_full_start = phrases.phrase_end_offsets(last_phrases, spacing) - min_bytes
    is_confirmed = last_full_start >= boundaries
    confirmed_starts = np.concatenate(
        [boundaries[is_confirmed], last_full_start[is_confirmed]]
    )

    first_start = boundaries - first_phrases["before"]
    last_start = np.where(
        lcp < _MAX_DEPTH,
        np.minimum(boundaries, last_full_start + last_phrases["beyond"]),
        boundaries,
    )
    span_starts, span_ends = repeats.merge_windows(confirmed_starts, min_bytes)
    covered_until = np.append(0, span_ends)[
        np.searchsorted(span_starts, first_start, side="right")
    ]
    is_open = covered_until < last_start + min_bytes

    has_context = (
        is_confirmed & ~is_open & (np.append(0, records["step"])[match_indices] > 0)
    )
    digest_bytes = records["digest"].tobytes()
    context_hashes = range_digests(
        digest_bytes, 8 * (match_indices - 1), 8 * (match_indices + lcp)
    )[:, 0]
    fields = {
        "phrase": first_phrases["digest"][:, 0].astype(np.int64),
        "context": pa.array(context_hashes.astype(np.int64), mask=~has_context),
        "first": first_start,
        "last": last_start,
        "is_open": is_open,
    }
    candidates = (
        pa.record_batch(fields).to_struct_array().filter(first_start <= last_start)
    )
    return pa.table(
        {
            "block": string_table["string"],
            "records": [confirmed_starts.astype(repeats.OFFSET_DTYPE).tobytes()],
            "candidates": list_array(candidates, [len(candidates)]),
        }
    )


def _verify_edge_windows(
    corpus: Corpus, matches_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Verify the open windows against all candidates that start with the same phrase."""
    num_buckets = corpus.buckets

    def hash_windows(block: Block, window_ranges: pa.Table) -> pa.Table:
        first_start = window_ranges["first"].to_numpy()
        last_start = window_ranges["last"].to_numpy()
        offsets = np.sort(concat_ranges(first_start, last_start - first_start + 1))
        text_lengths = np.array([len(text) for text in block.texts])
        text_indices = np.searchsorted(block.offsets, offsets, side="right") - 1
        # If a comparison hit the depth limit, a candidate can extend past the end of its text.
        in_bounds = offsets + min_bytes <= (block.offsets + text_lengths)[text_indices]
        offsets = offsets[in_bounds]
        text_indices = text_indices[in_bounds]
        starts = (
            offsets
            + (np.cumsum(text_lengths) - text_lengths - block.offsets)[text_indices]
        )
        digests = range_digests(b"".join(block.texts), starts, starts + min_bytes)
        return repeats.pack_by_digest(
            block.number, repeats.windows(digests, offsets), num_buckets
        )

    edge_windows_df = store_result(
        lambda: _select_edge_windows(matches_df), "edge-windows"
    )
    return repeats.filter_repeated(
        corpus.revisit(edge_windows_df, hash_windows, BUCKETED_RECORDS_SCHEMA),
        repeats.WINDOW_DTYPE,
        "offset",
    )


def _select_edge_windows(matches_df: DataFrame) -> DataFrame:
    candidates_df = matches_df.select("block", F.inline("candidates"))
    open_phrases_df = store(
        candidates_df.filter("is_open").select("phrase").distinct(), "open-phrases"
    )
    edge_candidates_df = store(
        candidates_df.join(open_phrases_df, "phrase", "left_semi"), "edge-candidates"
    )
    # Windows with a context are already covered, so one representative per context is enough.
    representatives_df = edge_candidates_df.filter(
        "context IS NOT NULL"
    ).dropDuplicates(["phrase", "context"])
    return (
        edge_candidates_df.filter("context IS NULL")
        .union(representatives_df)
        .select("block", "first", "last")
    )


def _kept_bytes() -> Column:
    """Return the bytes of ``text`` that fall outside ``spans``."""
    text_bytes = F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array("n_bytes"))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
            "string"
        ),
    )
    return F.array_join(segments, "").cast("binary")
