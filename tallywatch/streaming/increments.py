"""Materialized views of the increment stream: daily counters, gate alerts and activity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.gate import (
    GATE_WIDTH,
    compute_activity_gates,
    baseline_columns,
    deviation_direction,
)
from tallywatch.operators.increments import (
    filter_valid_increments,
    aggregate_daily_increments,
)
from tallywatch.operators.series import date_ordered_window
from tallywatch.operators.sharding import sharded_join
from tallywatch.schemas import (
    ACTIVITY_KEY,
    COUNTER_KEY,
    KEY_SCHEMA,
    SERIES_KEY,
    SERIES_SCHEMA,
)
from tallywatch.sources.buckets import Bucketing
from tallywatch.streaming.changes import get_or_create_counter_replica
from tallywatch.streaming.live_table import LiveTable, get_or_create_table
from tallywatch.streaming.runner import LiveJob, cached, maintain_table

COUNTERS_SCHEMA = (
    f"{KEY_SCHEMA}, counter bigint, increments bigint, late_increments bigint"
)
ALERTS_SCHEMA = f"{KEY_SCHEMA}, counter bigint, activity_mean double, activity_sd double, direction string"
ACTIVITY_BOUNDS_SCHEMA = f"{KEY_SCHEMA}, first_at timestamp_ntz, last_at timestamp_ntz"
GAPS_SCHEMA = f"{SERIES_SCHEMA}, silent_from timestamp_ntz, resumed_at timestamp_ntz, silent_seconds bigint"


def maintain_daily_counters(
    increments: DataFrame, output_dir: str, interval: str | None = None
) -> LiveJob:
    """Maintain each key's total and increment count, with a separate count of late increments."""
    table = LiveTable(
        increments.sparkSession,
        f"{output_dir}/daily_counters",
        COUNTERS_SCHEMA,
        COUNTER_KEY,
    )
    totals = aggregate_daily_increments(increments).withColumnRenamed(
        "added", "counter"
    )
    return maintain_table(table, totals, interval)


def maintain_gate_alerts(
    increments: DataFrame,
    counters: DataFrame,
    output_dir: str,
    interval: str | None = None,
    width: int = GATE_WIDTH,
) -> LiveJob:
    """Keep an alert open while a day's running total is outside its activity's gate bounds.

    The stored counters and their gates are snapshotted on the first run and never refreshed.
    """
    replica = get_or_create_counter_replica(counters, output_dir, by=SERIES_KEY)
    activity_bucketing = Bucketing(ACTIVITY_KEY, 128)
    gates = get_or_create_table(
        compute_activity_gates(replica.read(), width),
        f"{output_dir}/gates",
        activity_bucketing,
    )
    table = LiveTable(
        increments.sparkSession, f"{output_dir}/alerts", ALERTS_SCHEMA, COUNTER_KEY
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as totals:
            days = (
                sharded_join(
                    totals, gates.read(near=totals), ACTIVITY_KEY, by="scenario"
                )
                .join(replica.read(near=totals), COUNTER_KEY, "left")
                .withColumn("counter", F.col("added") + F.zeroifnull("counter"))
                .withColumn("direction", deviation_direction(F.col("counter")))
                .select("*", *baseline_columns("activity"))
            )
            table.update(days, batch_id, removed=F.col("direction").isNull())

    return maintain_table(
        table, aggregate_daily_increments(increments), interval, apply_batch
    )


def maintain_activity_gaps(
    increments: DataFrame,
    output_dir: str,
    interval: str | None = None,
    gap_threshold: timedelta = timedelta(days=1),
) -> LiveJob:
    """Maintain the gaps between consecutive increments of a series that exceed ``gap_threshold``.

    The threshold must be at least one day. Such a gap cannot fall within a single date, so only
    each date's first and last timestamps are stored. Redelivered increments change neither, so no
    deduplication state is needed.
    """
    if gap_threshold < timedelta(days=1):
        raise ValueError(
            "Silences shorter than a day cannot be told from daily extremes"
        )
    spark = increments.sparkSession
    bounds_table = LiveTable(
        spark,
        f"{output_dir}/heard",
        ACTIVITY_BOUNDS_SCHEMA,
        COUNTER_KEY,
        bucketing=Bucketing(SERIES_KEY),
    )
    table = LiveTable(spark, f"{output_dir}/silences", GAPS_SCHEMA, SERIES_KEY)
    gap_duration = F.col("resumed_at") - F.col("silent_from")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        updated_bounds = bounds_table.update(batch, batch_id)
        gaps = (
            bounds_table.read(near=updated_bounds)
            .join(updated_bounds, SERIES_KEY, "left_semi")
            .withColumnRenamed("first_at", "resumed_at")
            .withColumn("silent_from", F.lag("last_at").over(date_ordered_window()))
            .withColumn("silent_seconds", gap_duration.cast("bigint"))
        )
        # The first date has no preceding gap. Its tombstone clears the series if no gaps remain.
        is_first_date = F.col("silent_from").isNull()
        table.update(
            gaps.filter(is_first_date | (gap_duration > gap_threshold)),
            batch_id,
            is_first_date,
        )

    bound_aggs = [
        F.min("occurred_at").alias("first_at"),
        F.max("occurred_at").alias("last_at"),
    ]
    daily_bounds = (
        filter_valid_increments(increments).groupBy(*COUNTER_KEY).agg(*bound_aggs)
    )
    return maintain_table(table, daily_bounds, interval, apply_batch)
