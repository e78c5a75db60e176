"""Deterministic, size-bounded sampling of labelled rows for classifier training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_sampled(fraction: Column) -> Column:
    """Return whether the 64-bit hash in ``draw`` falls in the lowest ``fraction`` of the hash range."""
    return F.col("draw") / 2.0**64 + 0.5 <= fraction


def bounded_sample(df: DataFrame, fraction: Column, limit: int) -> pa.Table:
    """Collect approximately ``fraction`` of the rows, capped at ``limit``.

    The sampling filter runs first so that the limit does not fetch ``limit`` rows per partition.
    """
    sampled_df = df.filter(is_sampled(fraction))
    return sampled_df.orderBy(F.xxhash64("draw")).limit(limit).toArrow()
