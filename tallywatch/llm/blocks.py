"""Assign an address to every byte of a corpus, and shuffle records about those addresses in bulk.

The texts are materialized once and addressed by cumulative size. Rows whose addresses share the
high bits form a *block* of a few megabytes, and a position in a text is an *offset* into its block.
Addresses are independent of the caller's ids, so ids may be null or duplicated, and duplicate texts
are distributed across blocks like any other rows.

Some operators emit a record for every word in the corpus. A Spark row would be several times larger
than such a record, so all records from one block to one bucket are packed into a single binary row.
Results are returned to the block in the same way.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tallywatch.llm.batches import find_runs
from tallywatch.llm.storage import store

BLOCK_BITS = 22
BUCKETED_RECORDS_SCHEMA = "bucket long, block long, records binary"
BLOCK_RESULTS_SCHEMA = "block long, records binary"

_PARTITION_BITS = 40
# Address padding after each row. It separates rows and bounds the number of rows per block.
_ROW_GAP = 64
_TEXT_BYTES_PER_BUCKET = 8 * 2**20


@dataclass(frozen=True)
class Block:
    """The rows of one block, sorted by offset."""

    number: int
    offsets: np.ndarray
    texts: list[bytes]

    @property
    def addresses(self) -> np.ndarray:
        """The global address of each row."""
        return self.offsets + (self.number << BLOCK_BITS)


@dataclass(frozen=True)
class Corpus:
    """Materialized rows with ``address``, ``block`` and ``text``, and a size-based bucket count."""

    rows: DataFrame
    buckets: int

    def scan(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block without a shuffle. A block may arrive in several parts."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in find_runs(batch["block"].to_numpy()):
                    yield from func(_build_block(batch[start:end])).to_batches()

        return self.rows.select("block", "address", "text").mapInArrow(
            map_batches, schema
        )

    def revisit(
        self,
        annotations_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each complete block and its matching rows in ``annotations_df``."""

        def process_block(rows: pa.Table, block_annotations: pa.Table) -> pa.Table:
            return func(_build_block(rows), block_annotations)

        return self.beside(annotations_df).applyInArrow(process_block, schema)

    def beside(self, annotations_df: DataFrame) -> PandasCogroupedOps:
        """Cogroup rows and annotations by block. All uses in one plan share the rows' shuffle."""
        return self.rows.groupBy("block").cogroup(annotations_df.groupBy("block"))


def assign_addresses(df: DataFrame) -> Corpus:
    """Assign an address to each row and materialize the result. Requires a ``text`` column."""

    def compute_addresses(size_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        next_address = TaskContext.get().partitionId() << _PARTITION_BITS
        for batch in size_batches:
            padded_sizes = batch.to_numpy().astype(np.int64) + _ROW_GAP
            yield pa.array(next_address + np.cumsum(padded_sizes) - padded_sizes)
            next_address += int(padded_sizes.sum())

    corpus_df = store(
        df.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)))
        .withColumn(
            "address",
            F.arrow_udf(compute_addresses, "long").asNondeterministic()("n_bytes"),
        )
        .withColumn("block", F.shiftright("address", BLOCK_BITS)),
        "corpus",
    )
    total_bytes = corpus_df.agg(F.sum("n_bytes")).first()[0] or 0
    return Corpus(
        corpus_df,
        choose_bucket_count(df.sparkSession, total_bytes, _TEXT_BYTES_PER_BUCKET),
    )


def choose_bucket_count(
    spark: SparkSession, total_size: int, size_per_bucket: int
) -> int:
    """Return a bucket count large enough to bound the bucket size and keep every core busy."""
    return max(
        math.ceil(total_size / size_per_bucket),
        2 * spark.sparkContext.defaultParallelism,
    )


def pack_by_bucket(block_id: int, records: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Pack a block's records into one binary row per destination bucket."""
    order = np.argsort(buckets, kind="stable")
    records, buckets = records[order], buckets[order]
    bounds = find_runs(buckets)
    return pa.table(
        {
            "bucket": pa.array(
                [int(buckets[start]) for start, _ in bounds], pa.int64()
            ),
            "block": pa.array([block_id] * len(bounds), pa.int64()),
            "records": pa.array(
                [records[start:end].tobytes() for start, end in bounds], pa.binary()
            ),
        }
    )


def unpack(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize the packed ``records`` column into a single array."""
    return np.frombuffer(b"".join(table["records"].to_pylist()), dtype)


def process_buckets(
    bucketed_df: DataFrame,
    dtype: np.dtype,
    func: Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Group records by bucket, apply ``func``, and key the results by their source block.

    ``func`` takes a bucket id and its records. It returns a mask of the records that have a result,
    and the results for those records.
    """

    def process_bucket(table: pa.Table) -> pa.Table:
        mask, results = func(table["bucket"][0].as_py(), unpack(table, dtype))
        ends = np.cumsum(
            [len(payload.as_buffer()) // dtype.itemsize for payload in table["records"]]
        )
        parts = np.split(results, np.searchsorted(np.flatnonzero(mask), ends[:-1]))
        packed = pa.array([part.tobytes() for part in parts], pa.binary())
        block_results = pa.table({"block": table["block"], "records": packed})
        return block_results.filter([len(part) > 0 for part in parts])

    return bucketed_df.groupBy("bucket").applyInArrow(
        process_bucket, BLOCK_RESULTS_SCHEMA
    )


def _build_block(rows: pa.Table | pa.RecordBatch) -> Block:
    rows = rows.sort_by("address")
    block_id = rows["block"][0].as_py()
    offsets = rows["address"].to_numpy() - (block_id << BLOCK_BITS)
    texts = rows["text"].cast(pa.large_binary()).to_pylist()
    return Block(block_id, offsets, [text or b"" for text in texts])
