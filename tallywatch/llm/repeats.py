"""Find duplicate digests across a corpus and convert repeated windows into per-row spans."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch.llm.batches import list_array
from tallywatch.llm.blocks import (
    BLOCK_BITS,
    Corpus,
    assign_addresses,
    process_buckets,
    pack_by_bucket,
    unpack,
)
from tallywatch.llm.columns import ROW_COLUMN, pack_columns

OFFSET_DTYPE = np.dtype(np.uint32)
WINDOW_DTYPE = np.dtype([("digest", np.uint64, (2,)), ("offset", OFFSET_DTYPE)])


def assign_document_addresses(docs: DataFrame, text_column: str) -> Corpus:
    """Materialise packed documents with their addresses, without storing the text column twice."""
    row_without_text = F.col(ROW_COLUMN).withField(f"`{text_column}`", F.lit(""))
    return assign_addresses(
        pack_columns(docs, text=F.col(text_column)).withColumn(
            ROW_COLUMN, row_without_text
        )
    )


def windows(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a ``WINDOW_DTYPE`` structured array from digests and offsets."""
    records = np.empty(len(offsets), WINDOW_DTYPE)
    records["digest"], records["offset"] = digests, offsets
    return records


def pack_by_digest(block_id: int, records: np.ndarray, n_buckets: int) -> pa.Table:
    """Partition a block's records by digest, sending one record per digest to its unsalted bucket.

    Records that repeat within the block are already known duplicates, so they all go to a bucket
    salted by the block id. This spreads a hot digest across all buckets to avoid skew.
    """
    is_first, is_repeated = _digest_masks(records["digest"])
    bucket_ids = records["digest"][:, 0] % np.uint64(n_buckets)
    salted_ids = (
        bucket_ids[is_repeated] + np.uint64(hash((block_id,)) % n_buckets)
    ) % np.uint64(n_buckets)
    shuffle_records = np.concatenate([records[is_first], records[is_repeated]])
    return pack_by_bucket(
        block_id, shuffle_records, np.concatenate([bucket_ids[is_first], salted_ids])
    )


def filter_repeated(
    bucketed_df: DataFrame, dtype: np.dtype, field: str | None = None
) -> DataFrame:
    """Return the records whose digest occurs more than once in the corpus.

    If ``field`` is given, only that field is returned. The same record may appear twice.
    """

    def select_repeated(_: int, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_repeated = _digest_masks(records["digest"])[1]
        return is_repeated, (records[field] if field else records)[is_repeated]

    return process_buckets(bucketed_df, dtype, select_repeated)


def merge_windows(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent fixed-width windows and return the span starts and ends."""
    starts = np.sort(starts).astype(np.int64)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = np.diff(starts) > width
    return starts[is_span_start], starts[np.roll(is_span_start, -1)] + width


def with_spans(corpus: Corpus, starts_df: DataFrame, width: int) -> DataFrame:
    """Add a ``spans`` column to the corpus rows by merging the windows at the given start offsets."""
    spans_schema = StructType.fromDDL("spans array<struct<start: int, end: int>>")
    schema = StructType([*corpus.rows.schema, *spans_schema])
    arrow_schema = to_arrow_schema(schema)

    def append_spans(rows: pa.Table, packed_starts: pa.Table) -> pa.Table:
        rows = rows.sort_by("address")
        offsets = rows["address"].to_numpy() - (rows["block"][0].as_py() << BLOCK_BITS)
        span_starts, span_ends = merge_windows(
            unpack(packed_starts, OFFSET_DTYPE), width
        )
        row_indices = np.searchsorted(offsets, span_starts, side="right") - 1
        bounds = [
            (bound - offsets[row_indices]).astype(np.int32)
            for bound in (span_starts, span_ends)
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        spans_by_row = list_array(spans, np.bincount(row_indices, minlength=len(rows)))
        return rows.append_column("spans", spans_by_row).cast(arrow_schema)

    return corpus.beside(starts_df).applyInArrow(append_spans, schema)


def _digest_masks(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each digest and for all rows with a duplicate digest."""
    order = np.lexsort(digests.T)
    sorted_digests = digests[order]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (sorted_digests[1:] != sorted_digests[:-1]).any(axis=1)
    is_first, is_repeated = np.empty((2, len(order)), bool)
    is_first[order], is_repeated[order] = is_boundary[:-1], ~(
        is_boundary[:-1] & is_boundary[1:]
    )
    return is_first, is_repeated
