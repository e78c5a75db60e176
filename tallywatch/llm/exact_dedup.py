"""Exact deduplication with separate handling of heavy hitters, using only built-in functions.

A Misra-Gries summary finds candidate heavy-hitter digests. The row to keep for each is computed
from the full data and broadcast, so their duplicates are resolved without a shuffle. Only the other
digests are shuffled, and none of them accounts for more than ``1 / (counters + 1)`` of the rows.

Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty. In
each duplicate group, the row with the largest id is kept. Null ids rank lowest, and exactly one row
is kept when several tie for the largest id. Empty input gives an empty result. Texts are hashed
without truncation, and other columns, whatever their names, do not affect deduplication.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.columns import (
    ascii_lower,
    null_to_empty,
    sha256,
    unpack_columns,
    pack_columns,
)
from tallywatch.llm.storage import store

DEFAULT_COUNTERS = 4096
# Number of summaries left after each merge level, starting from one per input partition.
_MERGE_TREE_WIDTHS = (1024, 32, 1)


def report_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    digests = _store_digests(docs, id_column, text_column)
    joined_df = digests.join(
        F.broadcast(_resolve_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    frequent_df = joined_df.filter(F.col("winner").isNotNull())
    infrequent_df = joined_df.filter(F.col("winner").isNull()).withColumns(
        {
            "winner": F.max(_dedup_order_key()).over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return frequent_df.unionByName(infrequent_df).select(
        F.col("id").alias(id_column),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("winner.serial")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int = DEFAULT_COUNTERS,
) -> DataFrame:
    """Return one unchanged row per text. Heavy-hitter duplicates are dropped before the shuffle."""
    heavy_hitters = _resolve_heavy_hitters(
        _store_digests(docs, id_column, text_column), counters
    )
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(F.desc("id"), "spelling")
    )
    raw_text_hash = F.xxhash64(text_column)
    return unpack_columns(
        pack_columns(
            docs,
            id=F.col(id_column),
            spelling=raw_text_hash,
            digest=_text_digest(text_column),
        )
        .join(F.broadcast(heavy_hitters), "digest", "left")
        .filter(F.col("winner").isNull() | F.col("id").eqNullSafe(F.col("winner.id")))
        .withColumn("place", row_number)
        .filter("place = 1")
    )


def misra_gries(df: DataFrame, key: str, counters: int) -> DataFrame:
    """Return up to ``counters`` keys, including all with over ``1 / (counters + 1)`` of the rows.

    Each key's ``weight`` underestimates its count by at most that many rows. Summaries are merged
    as in Agarwal et al., "Mergeable Summaries" (2012): sum the weights per key, then subtract the
    weight ranked ``counters + 1`` from all of them.
    """
    summaries = df.select(
        key, F.spark_partition_id().alias("summary"), F.lit(1).alias("weight")
    )
    summaries = _merge_summaries(summaries, key, counters)
    for width in _MERGE_TREE_WIDTHS:
        regrouped = summaries.withColumn("summary", F.col("summary") % width)
        summaries = _merge_summaries(regrouped, key, counters)
    return summaries.drop("summary")


def _merge_summaries(summaries: DataFrame, key: str, counters: int) -> DataFrame:
    weight_window = (
        Window.partitionBy("summary")
        .orderBy(F.desc("weight"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = F.coalesce(
        F.nth_value("weight", counters + 1).over(weight_window), F.lit(0)
    )
    return (
        summaries.groupBy("summary", key)
        .agg(F.sum("weight").alias("weight"))
        .withColumn("weight", F.col("weight") - decrement)
        .filter("weight > 0")
    )


def _text_digest(text_column: str) -> Column:
    return sha256(ascii_lower(null_to_empty(text_column)))


def _store_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Hash the texts once. Materializing the result also keeps the ``serial`` tiebreaker stable."""
    digests = docs.select(
        F.col(id_column).alias("id"),
        _text_digest(text_column).alias("digest"),
        F.monotonically_increasing_id().alias("serial"),
    )
    return store(digests, "digests")


def _dedup_order_key() -> Column:
    return F.struct("id", "serial")


def _resolve_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the row to keep and the exact group size for up to ``counters`` heavy hitters."""
    candidates = misra_gries(digests, "digest", counters).select("digest")
    heavy_hitters = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.max(_dedup_order_key()).alias("winner"), F.count("*").alias("group_size")
        )
    )
    return store(heavy_hitters, "heavy-winners")
