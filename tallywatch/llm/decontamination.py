"""Detect benchmark contamination with a prefix-filtered set join, using only built-in functions.

Each benchmark item is split into sliding windows of words; an item shorter than the window size is
a single window. A document span matches a window if it contains enough of the window's shingles, by
default all of them. With shingles sorted by ascending corpus frequency, a span that may miss ``k``
of them must contain one of the first ``k + 1``, so only that prefix is joined. A shingle's offset
in the window determines where the candidate span starts. Candidates that exceed the document bounds
are dropped, and the rest are verified word by word.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A
null text has no words, and an item without words matches nothing. An item with a null id adds to
``hit_words`` but not to ``item_ids``. Items that share an id count once; duplicate documents each
keep their row. An empty benchmark flags no documents, and an empty corpus gives an empty result.
Texts are never truncated, and other columns pass through unless an output column replaces them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.columns import (
    ascii_lower,
    null_to_empty,
    sha256,
    unpack_columns,
    pack_columns,
)
from tallywatch.llm.joins import join_variable_width_lookup, lookup_join, salted_join
from tallywatch.llm.storage import store

# Matches anything except ASCII control characters, whitespace and punctuation.
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"


@dataclass(frozen=True)
class MatchParams:
    """Thresholds for matching document spans against benchmark windows.

    A span matches if it has at least ``percent`` of the window's shingles at the same offsets. At
    100 the match is exact and ``shingle_words`` does not affect the result. Lower values also match
    passages in which some words were replaced.
    """

    window_words: int = 10
    shingle_words: int = 3
    percent: int = 100
    # Windows or hits that take more memory than this are shuffled instead of broadcast.
    max_broadcast_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.window_words:
            raise ValueError("shingle_words must lie between 1 and window_words")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    params: MatchParams = MatchParams(),
) -> DataFrame:
    """Annotate each document with its overlap with a ``benchmark`` of (item_id, text) rows.

    Adds ``n_words``, ``hit_words`` (sorted zero-based positions of the words in matching spans) and
    ``item_ids`` (sorted ids of the items with a matching window).
    """
    windows = _build_benchmark_windows(benchmark, params)
    occurrences = store(
        _find_occurrences(docs, text_column, windows, params), "occurrences"
    )
    positions = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    hit_words = (
        occurrences.select("text_key", positions.alias("position"))
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_set("position")).alias("hit_words"))
    )
    matched_items = (
        lookup_join(occurrences, windows.select("window_key", "item_id"), "window_key")
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    text = null_to_empty(text_column)
    packed_df = pack_columns(
        docs, text_key=sha256(text), n_words=F.regexp_count(text, F.lit(_WORD_PATTERN))
    )
    hits = hit_words.join(matched_items, "text_key")
    hit_bytes = (
        128
        + 4 * F.size("hit_words")
        + 8 * F.octet_length(F.col("item_ids").cast("string"))
    )
    return unpack_columns(
        join_variable_width_lookup(
            packed_df, hits, "text_key", hit_bytes, params.max_broadcast_bytes
        ),
        {
            "n_words": F.col("n_words").cast("long"),
            "hit_words": F.coalesce("hit_words", F.array()),
            "item_ids": F.coalesce("item_ids", F.array()),
        },
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    params: MatchParams = MatchParams(),
) -> DataFrame:
    """Drop documents that match any benchmark window and return the other rows unchanged."""
    occurrences = _find_occurrences(
        docs, text_column, _build_benchmark_windows(benchmark, params), params
    )
    packed_df = pack_columns(docs, text_key=sha256(null_to_empty(text_column)))
    return unpack_columns(
        lookup_join(
            packed_df,
            occurrences.select("text_key").distinct(),
            "text_key",
            "left_anti",
        )
    )


def _tokenize(text_column: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(text_column)), F.lit(_WORD_PATTERN), 0
    )


def _shingle_hash(
    words_column: str, start: Column, width: Column, params: MatchParams
) -> Column:
    """Hash ``width`` words from ``start``. A collision only adds a candidate to verify."""
    return F.xxhash64(
        *[
            F.when(width > i, F.get(words_column, start + i))
            for i in range(params.shingle_words)
        ]
    )


def _build_benchmark_windows(benchmark: DataFrame, params: MatchParams) -> DataFrame:
    last_start = F.greatest(F.size("words") - params.window_words + 1, F.lit(1))
    windows = (
        benchmark.select("item_id", _tokenize("text").alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "item_id",
            F.slice("words", F.col("start"), params.window_words).alias("window"),
        )
        .distinct()
        .withColumn("window_key", sha256(F.array_join("window", " ")))
        .withColumn("width", _shingle_width(params))
    )
    return store(windows, "item-windows")


def _find_occurrences(
    docs: DataFrame, text_column: str, windows: DataFrame, params: MatchParams
) -> DataFrame:
    """Return a distinct (text_key, window_key, start, length) row for each window match."""
    row_bytes = F.octet_length(F.array_join("window", " ")) + 16 * F.size("window") + 96
    prefix_bytes = row_bytes * _prefix_length(params)
    total_bytes, widths = windows.agg(
        F.sum(prefix_bytes), F.collect_set("width")
    ).first()
    can_broadcast = (total_bytes or 0) <= params.max_broadcast_bytes
    shingles = _document_shingles(docs, text_column, sorted(widths) or [1], params)
    join_func = _join_by_broadcast if can_broadcast else _join_by_shuffle

    start = F.col("position") - F.col("offset")
    length = F.size("window")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    span = F.slice("words", start - F.col("skipped") + 1, length)
    return (
        join_func(shingles, _window_shingles(windows, params), params)
        .filter(F.when(in_bounds, _matches_window(span, params)))
        .select("text_key", "window_key", start.alias("start"), length.alias("length"))
        .distinct()
    )


def _join_by_broadcast(
    shingles: DataFrame, tokens: DataFrame, params: MatchParams
) -> DataFrame:
    """Broadcast-join the window prefixes to avoid shuffling the documents."""
    vocabulary = F.broadcast(
        store(tokens.select("shingle").distinct(), "item-shingles")
    )
    counts = (
        shingles.join(vocabulary, "shingle", "left_semi").groupBy("shingle").count()
    )
    prefixes = F.broadcast(
        store(_select_prefix_shingles(tokens, counts, params), "prefixes")
    )
    if params.percent < 100:
        # Fuzzy matching runs outside whole-stage codegen, where each row copies its word array.
        return _trim_to_nearby_words(shingles, params).join(prefixes, "shingle")
    return shingles.withColumn("skipped", F.lit(0)).join(prefixes, "shingle")


def _join_by_shuffle(
    shingles: DataFrame, tokens: DataFrame, params: MatchParams
) -> DataFrame:
    """Shuffle-join the prefixes of a large benchmark, salting frequent shingles to limit skew."""
    counts = store(shingles.groupBy("shingle").count(), "shingle-counts")
    prefixes = store(_select_prefix_shingles(tokens, counts, params), "prefixes")
    return salted_join(
        _trim_to_nearby_words(shingles, params), prefixes, "shingle", counts=counts
    )


def _trim_to_nearby_words(shingles: DataFrame, params: MatchParams) -> DataFrame:
    """Trim ``words`` to the shingle's window range; ``skipped`` counts leading words removed."""
    skipped = F.greatest(F.col("position") - params.window_words + 1, F.lit(0))
    nearby_words = F.slice("words", skipped + 1, 2 * params.window_words)
    return shingles.withColumns({"skipped": skipped, "words": nearby_words})


def _document_shingles(
    docs: DataFrame, text_column: str, widths: list[int], params: MatchParams
) -> DataFrame:
    """Return one row per word and shingle width.

    Widths below ``shingle_words`` are needed to match items shorter than one shingle.
    """
    # explode_outer stops Spark from tokenizing each text again for an inferred non-empty filter.
    positions = F.explode_outer(
        F.sequence(F.lit(0), F.greatest(F.col("n_words") - 1, F.lit(0)))
    )
    text_key = sha256(null_to_empty(text_column))
    return (
        docs.select(text_key.alias("text_key"), _tokenize(text_column).alias("words"))
        .withColumn("n_words", F.size("words"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("position", positions)
        .withColumn(
            "shingle", _shingle_hash("words", F.col("position"), F.col("width"), params)
        )
    )


def _window_shingles(windows: DataFrame, params: MatchParams) -> DataFrame:
    return (
        windows.dropDuplicates(["window_key"])
        .withColumn("offset", F.explode(_shingle_offsets(params)))
        .withColumn(
            "shingle", _shingle_hash("window", F.col("offset"), F.col("width"), params)
        )
    )


def _select_prefix_shingles(
    tokens: DataFrame, counts: DataFrame, params: MatchParams
) -> DataFrame:
    """Select the rarest shingles of each window, then drop those absent from the corpus."""
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset"
    )
    return (
        tokens.join(counts, "shingle", "left")
        .groupBy("window_key", "window")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("by_rarity"))
        .select(
            "window_key",
            "window",
            F.inline(F.slice("by_rarity", 1, _prefix_length(params))),
        )
        .filter("count > 0")
        .drop("count")
    )


def _shingle_width(params: MatchParams) -> Column:
    """Return the number of words per shingle of ``window``."""
    return F.least(F.size("window"), F.lit(params.shingle_words))


def _shingle_offsets(params: MatchParams) -> Column:
    """Return the start offsets of the shingles in ``window``."""
    return F.sequence(F.lit(0), F.size("window") - _shingle_width(params))


def _prefix_length(params: MatchParams) -> Column:
    """Return the number of mismatched shingles allowed for ``window``, plus one."""
    return (
        F.floor(F.size(_shingle_offsets(params)) * (100 - params.percent) / 100).cast(
            "int"
        )
        + 1
    )


def _matches_window(span: Column, params: MatchParams) -> Column:
    """Check whether a span of the same length as ``window`` matches enough of its shingles."""
    if params.percent == 100:
        return span == F.col("window")

    def is_mismatch(offset: Column) -> Column:
        actual, expected = (
            F.slice(words, offset + 1, _shingle_width(params))
            for words in (span, "window")
        )
        return actual != expected

    return F.size(F.filter(_shingle_offsets(params), is_mismatch)) < _prefix_length(
        params
    )
