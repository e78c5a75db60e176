"""Merge all four feeds into the counter table, shuffling the table only once."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators import changes, increments, staging
from tallywatch.schemas import COUNTER_KEY
from tallywatch.sources import json_saves

# Counter sources, in the order they are applied.
SOURCES = STORED, STAGING, PAYLOAD, CHANGE, INCREMENT = (
    "stored",
    "staging",
    "payload",
    "change",
    "increment",
)


@dataclass(frozen=True)
class Feeds:
    """The input feeds: typed staging rows, parsed save requests, changes and increments."""

    typed_staging: DataFrame
    saves: DataFrame
    changes: DataFrame
    increments: DataFrame


def merge_feeds(counters: DataFrame, feeds: Feeds) -> DataFrame:
    """Merge all feeds into the counter table, recording the ``source`` that last wrote each row.

    Staging rows, save requests and changes overwrite a counter, in that order. Increments are then
    added to it, starting from 0 if it is missing, deleted or null.
    """
    source_dfs = [
        counters,
        staging.conform_activities(feeds.typed_staging),
        json_saves.get_latest_accepted_counters(feeds.saves),
        changes.get_latest_changes(feeds.changes),
        increments.aggregate_daily_increments(feeds.increments).withColumnRenamed(
            "added", "counter"
        ),
    ]
    prioritized_dfs = (
        df.select(
            *COUNTER_KEY,
            F.col("counter").cast("bigint"),
            F.lit(priority).alias("layer"),
        )
        for priority, df in enumerate(source_dfs)
    )
    is_increment = F.col("layer") == SOURCES.index(INCREMENT)
    source = F.col("source")
    merged = (
        reduce(DataFrame.union, prioritized_dfs)
        .groupBy(*COUNTER_KEY)
        .agg(
            F.max_by("counter", F.when(~is_increment, F.col("layer"))).alias(
                "replaced"
            ),
            F.sum(F.when(is_increment, F.col("counter"))).alias("added"),
            F.lit(list(SOURCES))[F.max("layer")].alias("source"),
        )
    )
    counter = F.coalesce(F.col("added") + F.zeroifnull("replaced"), "replaced")
    is_deleted = (source == CHANGE) & counter.isNull()
    return merged.filter(~is_deleted).select(
        *COUNTER_KEY, counter.alias("counter"), source
    )


def collect_rejected_rows(feeds: Feeds) -> DataFrame:
    """Return the rows rejected by ``merge_feeds`` with their feed, ID, reason and JSON content."""
    conformed_staging = staging.conform_activities(feeds.typed_staging)
    rejected_by_feed = {
        STAGING: staging.staging_rejects(feeds.typed_staging, conformed_staging),
        PAYLOAD: json_saves.filter_rejected_saves(feeds.saves).withColumnRenamed(
            "status", "reason"
        ),
        CHANGE: changes.filter_invalid_changes(feeds.changes),
        INCREMENT: increments.filter_invalid_increments(feeds.increments),
    }
    rejected_dfs = (
        df.select(
            F.lit(feed).alias("feed"),
            F.col(f"{feed}_id").alias("row_id"),
            "reason",
            F.to_json(F.struct("*").dropFields("reason")).alias("content"),
        )
        for feed, df in rejected_by_feed.items()
    )
    return reduce(DataFrame.union, rejected_dfs)
