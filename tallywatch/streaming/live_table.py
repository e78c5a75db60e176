"""A keyed, merge-on-read Parquet table with exactly-once micro-batch updates.

Each batch publishes a delta containing only the keys it changes, and readers merge the deltas with
the latest full version. A batch replayed after a restart supersedes its earlier attempt.
Accumulated deltas are compacted into one, and the table is rewritten in full only when the
fraction of changed rows exceeds ``COMPACTION_RATIO``.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywatch.sources.buckets import BUCKET, BLOOM_FILTER_OPTIONS, Bucketing
from tallywatch.sources.clustered import read_clustered, write_clustered
from tallywatch.sources.tables import write_parquet
from tallywatch.sources.versions import (
    list_committed_versions,
    is_version_committed,
    is_published,
    new_version,
    list_version_folders,
)

TOMBSTONE_COLUMN = "is_removed"
FULL, MERGED, DELTA = "full", "merged", "delta"
LABEL_PATTERN = re.compile(r"([a-z]+)_(-?[0-9]+)$")
INITIAL_BATCH_ID = -1
COMPACTION_RATIO = 0.1


@dataclass(frozen=True)
class LiveTable:
    """A table at ``path`` with the given ``schema``. Rows sharing a ``key`` are replaced together.

    Tables used for lookups set ``bucketing`` on a subset of the key columns. If ``is_clustered``
    is set, the initial version can be joined on the key without a shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    max_deltas: int = 20
    bucketing: Bucketing | None = None
    is_clustered: bool = False

    def seed(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial version, unless the table has already been published."""
        if not is_published(self.spark, self.path):
            self._write(rows, FULL, INITIAL_BATCH_ID)

    def update(
        self, rows: DataFrame, batch_id: int, removed: Column | bool = False
    ) -> DataFrame:
        """Upsert ``rows`` by key. Rows matching ``removed`` are tombstones that clear their key.

        Returns the rows read back from storage, so callers can reuse them without recomputation.
        """
        written = self._write(rows, DELTA, batch_id, removed)
        base_dirs, delta_dirs = self._layers()
        if len(delta_dirs) >= self.max_deltas:
            latest_changes = self._newest(
                [self._scan(delta_dir) for delta_dir in delta_dirs]
            )
            merged = self._write(
                latest_changes, MERGED, batch_id, F.col(TOMBSTONE_COLUMN)
            )
            if merged.count() > COMPACTION_RATIO * self._scan(*base_dirs).count():
                self._write(self.read(), FULL, batch_id)
        return written

    def read(
        self, before: float = math.inf, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as it was at the start of batch ID ``before``.

        With ``near``, the scan is pruned to those rows' buckets, which may also hold other keys.
        """
        base_dirs, delta_dirs = self._layers(before)
        bucket_filter = (
            self.bucketing.near(near)
            if near is not None and base_dirs + delta_dirs
            else F.lit(True)
        )
        rows = self._scan(*base_dirs).filter(bucket_filter)
        if delta_dirs:
            latest_changes = self._newest(
                [
                    self._scan(delta_dir).filter(bucket_filter)
                    for delta_dir in delta_dirs
                ]
            )
            unchanged = rows.join(latest_changes, list(self.key), "left_anti")
            rows = latest_changes.filter(~F.col(TOMBSTONE_COLUMN)).unionByName(
                unchanged
            )
        return rows.drop(TOMBSTONE_COLUMN, BUCKET)

    def batches_applied(self) -> int:
        """Return the number of batches applied. Pass it to ``read`` to pin the current snapshot."""
        latest_dir = next(list_committed_versions(self.spark, self.path), None)
        return int(LABEL_PATTERN.search(latest_dir)[2]) + 1 if latest_dir else 0

    def _layers(self, before: float = math.inf) -> tuple[list[str], list[str]]:
        """Return the directories of the latest full version (if any) and its deltas, newest first."""
        delta_dirs, seen_merged = [], False
        for version_dir in list_version_folders(self.spark, self.path):
            version_type, batch_id = LABEL_PATTERN.search(version_dir).groups()
            is_needed = int(batch_id) < before and (
                version_type == FULL or not seen_merged
            )
            if not (is_needed and is_version_committed(self.spark, version_dir)):
                continue
            if version_type == FULL:
                return [version_dir], delta_dirs
            delta_dirs.append(version_dir)
            # Use only each batch's last version. A merged version supersedes all earlier deltas.
            before = int(batch_id)
            seen_merged = version_type == MERGED
        return [], delta_dirs

    def _newest(self, deltas: list[DataFrame]) -> DataFrame:
        """Return each key's rows from the most recent delta that contains it."""
        if len(deltas) == 1:
            return deltas[0]
        ranked_deltas = (
            delta.withColumn("age", F.lit(age)) for age, delta in enumerate(deltas)
        )
        min_age = F.min("age").over(Window.partitionBy(*self.key))
        unioned = reduce(DataFrame.unionByName, ranked_deltas).withColumn(
            "newest", min_age
        )
        return unioned.filter("age = newest").drop("age", "newest")

    def _write(
        self,
        rows: DataFrame,
        version_type: str,
        batch_id: int,
        removed: Column | bool = False,
    ) -> DataFrame:
        rows = rows.withColumn(TOMBSTONE_COLUMN, F.lit(removed)).to(self._file_schema())
        options = None
        if self.bucketing:
            rows = self.bucketing.arrange(rows)
            options = self.bucketing.file_options()
        with new_version(
            self.spark, self.path, f"{version_type}_{batch_id}"
        ) as version_dir:
            return write_parquet(rows, version_dir, options).drop(BUCKET)

    def _scan(self, *version_dirs: str) -> DataFrame:
        if not version_dirs:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], self._file_schema()).limit(0)
        if self.is_clustered:
            return read_clustered(
                self.spark, *version_dirs, self.key, self._file_schema()
            )
        return self.spark.read.schema(self._file_schema()).parquet(*version_dirs)

    def _file_schema(self) -> StructType:
        bucket_ddl = f", {BUCKET} int" if self.bucketing else ""
        return StructType.fromDDL(
            f"{self.schema}, {TOMBSTONE_COLUMN} boolean{bucket_ddl}"
        )


def get_or_create_table(rows: DataFrame, path: str, bucketing: Bucketing) -> LiveTable:
    """Return the table at ``path``, keyed by ``bucketing.by`` and seeded with ``rows`` if new."""
    schema = rows.schema.toNullable().toDDL()
    table = LiveTable(
        rows.sparkSession, path, schema, bucketing.by, bucketing=bucketing
    )
    table.seed(rows)
    return table


def get_or_create_clustered_table(
    build_fn: Callable[[int], DataFrame],
    get_num_partitions: Callable[[], int],
    path: str,
    bucketing: Bucketing,
    options: dict[str, str],
) -> LiveTable:
    """Like ``get_or_create_table``, for rows too large to shuffle during writes or joins.

    ``build_fn`` takes a partition count and returns the rows partitioned by their key.
    """
    schema_df = build_fn(1)
    spark = schema_df.sparkSession
    schema = schema_df.schema.toNullable().toDDL()
    if not is_published(spark, path):
        num_partitions = get_num_partitions()
        rows = bucketing.with_bucket(
            build_fn(num_partitions).withColumn(TOMBSTONE_COLUMN, F.lit(False))
        )
        options = bucketing.file_options() | BLOOM_FILTER_OPTIONS | options
        with new_version(spark, path, f"{FULL}_{INITIAL_BATCH_ID}") as version_dir:
            write_clustered(
                rows, version_dir, bucketing.by, num_partitions, [BUCKET], options
            )
    return LiveTable(
        spark, path, schema, bucketing.by, bucketing=bucketing, is_clustered=True
    )
