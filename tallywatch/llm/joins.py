"""Skew-tolerant joins, for data in which one join key may cover a third of the large side.

A lookup table is broadcast only after its size has been measured. Above the threshold, both sides
are shuffled and hot keys are salted. Adaptive query execution cannot replace this: it skips skew
join optimisation when the next step groups by the same key.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.storage import store
from tallywatch.operators.sharding import get_shuffle_partitions

# Assumes fixed-width rows of up to about 100 bytes.
MAX_BROADCAST_ROWS = 100_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``rows`` with a narrow ``lookup`` table that has few rows per key.

    ``counted_in`` optionally names a lookup column that holds the row count of every repeated key,
    which avoids an extra scan of ``rows``.
    """
    lookup = store(lookup, "lookup")
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), on, how)
    counts = lookup.select(on, F.col(counted_in).alias("count")) if counted_in else None
    return salted_join(rows, lookup, on, how, counts)


def join_variable_width_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    row_bytes: Column,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Left-join a ``lookup`` with variable-width rows; ``row_bytes`` is each row's size in memory."""
    lookup = store(lookup, "lookup")
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return rows.join(F.broadcast(lookup), on, "left")
    return salted_join(rows, lookup, on, "left")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting the hot keys of ``rows`` to avoid skew.

    The rows of a hot key are spread across several salts, and its lookup rows are replicated for
    each salt. Other keys incur no overhead. A key can be hot even if it is null or unmatched.
    ``counts`` optionally provides a precomputed row ``count`` for each key.
    """
    hot_keys = _find_hot_keys(rows, on, counts)
    if hot_keys.isEmpty():
        return rows.join(lookup, on, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.col(on).eqNullSafe(F.col("hot_key")), "left"
        )
        return joined.withColumn("salt", salt).drop(*hot_keys.columns)

    n_salts = F.coalesce("salts", F.lit(1))
    # Salt by partition id: it spreads out even identical rows and is stable across task retries.
    salted_rows = add_salt(rows, F.spark_partition_id() % n_salts)
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [on, "salt"], how).drop("salt")


def _find_hot_keys(rows: DataFrame, on: str, counts: DataFrame | None) -> DataFrame:
    """Return keys that exceed half an average partition; there are fewer than two per partition."""
    if counts is None:
        total_rows = rows.count()
        counts = rows.groupBy(on).count()
    else:
        total_rows = counts.agg(F.sum("count")).first()[0]
    rows_per_salt = math.ceil((total_rows or 1) / (2 * get_shuffle_partitions(rows)))
    n_salts = F.ceil(F.col("count") / rows_per_salt).cast("int")
    hot_keys = counts.filter(n_salts > 1).select(
        F.col(on).alias("hot_key"), n_salts.alias("salts")
    )
    return store(hot_keys, "hot-keys")
