"""Aggregate increments (batches of hits) into daily counters, counting each exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.parsing import first_failure_reason
from tallywatch.schemas import COUNTER_KEY, SERIES_KEY

REQUIRED_COLUMNS = [*SERIES_KEY, "occurred_at", "amount"]


def filter_valid_increments(increments: DataFrame) -> DataFrame:
    """Drop increments with a null in any required column and add ``activity_date``."""
    return increments.dropna(subset=REQUIRED_COLUMNS).withColumn(
        "activity_date", F.to_date("occurred_at")
    )


def filter_invalid_increments(increments: DataFrame) -> DataFrame:
    """Return the distinct increments with a null in a required column, with a rejection ``reason``."""
    reason = first_failure_reason(
        **{f"missing_{name}": F.col(name).isNull() for name in REQUIRED_COLUMNS}
    )
    return increments.withColumn("reason", reason).dropna(subset="reason").distinct()


def aggregate_daily_increments(increments: DataFrame) -> DataFrame:
    """Deduplicate increments and sum the hits ``added`` per key. Supports batch and streaming input."""
    is_late = F.to_date("received_at") > F.col("activity_date")
    # Rows with the same id are identical. Streams only need ids in state; batch is faster on full rows.
    return (
        filter_valid_increments(increments)
        .dropDuplicates(["increment_id"] if increments.isStreaming else None)
        .groupBy(*COUNTER_KEY)
        .agg(
            F.count("*").alias("increments"),
            F.sum("amount").alias("added"),
            F.count_if(is_late).alias("late_increments"),
        )
    )


def rollup_increments(counters: DataFrame, increments: DataFrame) -> DataFrame:
    """Return the full counter table with increments added. ``increments`` is null on unaffected rows."""
    stored = counters.select(*COUNTER_KEY, F.col("counter").alias("previous_counter"))
    updated_counter = F.coalesce(
        F.col("added") + F.zeroifnull("previous_counter"), "previous_counter"
    )
    return stored.join(
        aggregate_daily_increments(increments), COUNTER_KEY, "full"
    ).select(
        *COUNTER_KEY,
        "increments",
        "added",
        "previous_counter",
        updated_counter.alias("counter"),
    )
