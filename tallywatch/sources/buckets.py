"""Parquet layout for data skipping, so a small batch reads only the buckets of its own keys.

Rows are repartitioned and sorted by a hash of their key, the *bucket*. Predicate pushdown on the
batch's buckets then skips nearly all row groups and pages, regardless of the batch's dates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.sharding import get_shuffle_partitions

BUCKET = "bucket"
NUM_BUCKETS = 2**20
# A batch that touches more buckets than this falls back to a full table scan.
MAX_LISTED_BUCKETS = 20_000
# IN lists of up to ten values are checked per page; longer lists are checked per row group.
_SHORT_LIST, _MAX_LISTS = 10, 50
# Bloom filters enable file skipping when every file spans the full bucket range.
BLOOM_FILTER_OPTIONS = {
    f"parquet.bloom.filter.enabled#{BUCKET}": "true",
    f"parquet.bloom.filter.expected.ndv#{BUCKET}": "2000",
}


@dataclass(frozen=True)
class Bucketing:
    """A table's lookup key columns (``by``) and Parquet page size, the minimum read per lookup."""

    by: Sequence[str]
    rows_per_page: int = 1024

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add the bucket column."""
        return df.withColumn(BUCKET, self._bucket())

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the bucket column, then repartition and sort so each file covers a bucket range.

        For tables keyed by activity, series are instead hash-partitioned across all files to avoid
        skew from very large activities. File skipping then relies on Parquet dictionary filtering.
        """
        df, num_files = self.with_bucket(df), get_shuffle_partitions(df)
        if "scenario" in df.columns and "scenario" not in self.by:
            partitioned_df = df.repartition(BUCKET, "scenario")
        else:
            partitioned_df = df.repartitionById(
                num_files, (F.col(BUCKET) / NUM_BUCKETS * num_files).cast("int")
            )
        return partitioned_df.sortWithinPartitions(BUCKET)

    def file_options(self) -> dict[str, str]:
        """Return Parquet writer options that keep row groups and pages small for data skipping."""
        return {
            "parquet.block.size": str(8 * 2**20),
            "parquet.page.row.count.limit": str(self.rows_per_page),
        }

    def near(self, batch_df: DataFrame) -> Column:
        """Return a predicate matching the buckets of ``batch_df``, which are collected eagerly."""
        buckets_df = (
            batch_df.select(self._bucket()).distinct().limit(MAX_LISTED_BUCKETS + 1)
        )
        buckets = sorted(bucket for (bucket,) in buckets_df.collect())
        if not 0 < len(buckets) <= MAX_LISTED_BUCKETS:
            return F.lit(bool(buckets))
        # One long IN list becomes a set lookup; many short lists would generate too much code.
        chunk_size = (
            _SHORT_LIST if len(buckets) <= _SHORT_LIST * _MAX_LISTS else len(buckets)
        )
        chunks = (
            map(str, buckets[i : i + chunk_size])
            for i in range(0, len(buckets), chunk_size)
        )
        return F.expr(
            " OR ".join(f"{BUCKET} IN ({', '.join(values)})" for values in chunks)
        )

    def _bucket(self) -> Column:
        return F.xxhash64(*self.by).bitwiseAND(NUM_BUCKETS - 1).cast("int")
