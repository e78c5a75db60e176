"""Apply a change data capture (CDC) stream of upserts and deletes that may arrive out of order.

The state store holds the latest change for each key, including deletes, so that an older upsert
arriving late cannot restore a deleted key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions import moments
from tallywatch.operators.changes import filter_invalid_changes, get_latest_changes
from tallywatch.operators.gate import (
    compute_activity_gates,
    baseline_columns,
    derive_gate,
)
from tallywatch.schemas import ACTIVITY_KEY, COUNTER_SCHEMA, COUNTER_KEY, SERIES_KEY
from tallywatch.sources.buckets import Bucketing
from tallywatch.streaming.live_table import LiveTable
from tallywatch.streaming.runner import LiveJob, append_to_files, maintain_table

COUNTER_REPLICA_SCHEMA = f"{COUNTER_SCHEMA}, last_change_id bigint"
LATEST_CHANGES_SCHEMA = f"{COUNTER_REPLICA_SCHEMA}, changed_at timestamp_ntz"
BASELINES_SCHEMA = (
    "activity_id bigint, stored_rows bigint, activity_mean double, activity_sd double, "
    f"moments {moments.SCHEMA}"
)


def get_or_create_counter_replica(
    counters: DataFrame, output_dir: str, by: Sequence[str] = ACTIVITY_KEY
) -> LiveTable:
    """Return the counter table replica in ``output_dir``, seeded from ``counters`` on first use.

    The replica is bucketed for lookups on the ``by`` columns, which must be the same on every call.
    """
    spark = counters.sparkSession
    table = LiveTable(
        spark,
        f"{output_dir}/counters",
        COUNTER_REPLICA_SCHEMA,
        COUNTER_KEY,
        bucketing=Bucketing(by),
    )
    table.seed(counters.withColumn("last_change_id", F.lit(None)))
    return table


def maintain_counters(
    changes: DataFrame,
    counters: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> LiveJob:
    """Apply changes to the counter replica, and write invalid changes to ``quarantine``.

    The job's output table holds the latest change for each key; a null counter marks a delete.
    """
    replica = get_or_create_counter_replica(counters, output_dir)
    latest_changes = LiveTable(
        changes.sparkSession,
        f"{output_dir}/latest_changes",
        LATEST_CHANGES_SCHEMA,
        COUNTER_KEY,
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        replica.update(
            latest_changes.update(batch, batch_id), batch_id, F.col("counter").isNull()
        )

    job = maintain_table(
        latest_changes, get_latest_changes(changes), interval, apply_batch
    )
    quarantine_query = append_to_files(
        filter_invalid_changes(changes), f"{output_dir}/quarantine", interval
    )
    return LiveJob(latest_changes, [*job.queries, quarantine_query])


def maintain_activity_stats(
    changes: DataFrame,
    counters: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> LiveJob:
    """Update each activity's baseline incrementally, without re-aggregating unchanged counters.

    Each batch looks up the previous values in the affected series' buckets, subtracts them from
    the exact moments and adds the new values.
    """
    spark = changes.sparkSession
    replica = get_or_create_counter_replica(counters, output_dir, by=SERIES_KEY)
    path = f"{output_dir}/baselines"
    activity_bucketing = Bucketing(ACTIVITY_KEY, rows_per_page=128)
    table = LiveTable(
        spark, path, BASELINES_SCHEMA, ACTIVITY_KEY, bucketing=activity_bucketing
    )
    table.seed(_to_baselines(compute_activity_gates(replica.read(before=0))))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows = replica.update(batch, batch_id, removed=F.col("counter").isNull())
        old_rows = replica.read(before=batch_id, near=new_rows).join(
            new_rows, COUNTER_KEY, "left_semi"
        )
        weighted_rows = new_rows.withColumn("copies", F.lit(1)).unionByName(
            old_rows.withColumn("copies", F.lit(-1)), allowMissingColumns=True
        )
        moment_deltas = weighted_rows.groupBy(*ACTIVITY_KEY).agg(
            moments.aggregate_moments(F.col("counter"), F.col("copies")).alias(
                "moments"
            )
        )
        baselines = table.read(before=batch_id, near=new_rows)
        previous_moments = baselines.select(
            *ACTIVITY_KEY, F.col("moments").alias("previous")
        )
        updated_moments = moments.combine_moments(F.col("previous"), F.col("moments"))
        gates = derive_gate(
            moment_deltas.join(previous_moments, ACTIVITY_KEY, "left"), updated_moments
        )
        table.update(_to_baselines(gates), batch_id, removed=F.col("stored_rows") == 0)

    return maintain_table(table, get_latest_changes(changes), interval, apply_batch)


def _to_baselines(gates: DataFrame) -> DataFrame:
    exact_moments = F.struct(*(f"gate.{field}" for field in moments.FIELDS)).alias(
        "moments"
    )
    row_count = F.col("gate.n").alias("stored_rows")
    return gates.select(
        *ACTIVITY_KEY, row_count, *baseline_columns("activity"), exact_moments
    )
