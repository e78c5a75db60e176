"""Mitigate data skew by spreading a hot key, such as a very large activity, across tasks.

Rows are salted with a *shard*, a hash of a column that varies within a key. The other side of a
join is replicated only to the shards that each key actually occupies, so ordinary keys add little
overhead, hot keys are distributed across the cluster, and no broadcast is needed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD = "shard"
# Also the maximum number of rows that one key sends to a task when its shards are merged.
SHARDS_PER_KEY = 2**16
MAX_BROADCAST_ROWS = 200_000


def with_shard(df: DataFrame, by: str = "scenario") -> DataFrame:
    """Add the shard (salt) column. Sharding by scenario splits an activity but never a series."""
    return df.withColumn(SHARD, F.hash(by).bitwiseAND(SHARDS_PER_KEY - 1))


def sharded_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join of a possibly skewed ``df`` with a lookup that has few rows per key."""
    df = with_shard(df, by)
    salted_lookup_df = (
        df.select(*join_keys, SHARD).distinct().join(lookup_df, list(join_keys))
    )
    return df.join(salted_lookup_df, [*join_keys, SHARD], how).drop(SHARD)


def broadcast_or_sharded_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    by: str,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Eagerly count the lookup, then use a broadcast join if it is small or a salted join if not."""
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return sharded_join(df, lookup_df, join_keys, by, how)


def repartition_for_compute(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` before CPU-intensive work.

    The partition count is explicit because adaptive query execution coalesces partitions by size
    in bytes, which is a poor proxy for the cost of fitting models.
    """
    return df.repartition(num_partitions or get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(conf.get("spark.sql.shuffle.partitions")), int(initial_partitions or 1)
    )
