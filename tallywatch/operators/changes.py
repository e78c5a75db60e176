"""Bulk upserts, deletes and lookups by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.parsing import first_failure_reason
from tallywatch.operators.series import date_range_predicate
from tallywatch.operators.sharding import sharded_join
from tallywatch.schemas import COUNTER_KEY

SAVE, DELETE = "save", "delete"


def change_rejection_reason() -> Column:
    """Return the reason a change fails validation, or null if it is valid."""
    op = F.col("op")
    return first_failure_reason(
        incomplete_key=F.greatest(*(F.col(name).isNull() for name in COUNTER_KEY)),
        unknown_op=op.isNull() | ~op.isin(SAVE, DELETE),
        save_without_counter=(op == SAVE) & F.col("counter").isNull(),
    )


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that pass validation."""
    return changes.filter(change_rejection_reason().isNull())


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return invalid changes with their rejection ``reason``, deduplicated by ``change_id``."""
    invalid_changes = changes.withColumn("reason", change_rejection_reason()).dropna(
        subset="reason"
    )
    return invalid_changes.dropDuplicates(["change_id"])


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per key, breaking ties by the highest change ID.

    ``counter`` is null if and only if the change is a delete. Supports streaming DataFrames.
    """
    saved_counter = F.when(F.col("op") == SAVE, F.col("counter")).alias("counter")
    change_struct = F.struct(
        "changed_at", F.col("change_id").alias("last_change_id"), saved_counter
    )
    latest_changes = (
        filter_valid_changes(changes)
        .groupBy(*COUNTER_KEY)
        .agg(F.max(change_struct).alias("latest"))
    )
    return latest_changes.select(*COUNTER_KEY, "latest.*")


def apply_changes(counters: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply saves and deletes to the counter table, setting ``last_change_id`` on upserted rows."""
    latest_changes = get_latest_changes(changes)
    upserts = latest_changes.dropna(subset="counter").select(
        *COUNTER_KEY, "counter", "last_change_id"
    )
    unchanged_rows = counters.join(latest_changes, COUNTER_KEY, "left_anti")
    return unchanged_rows.unionByName(upserts, allowMissingColumns=True)


def compare_changes(counters: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``was_stored``, ``old_counter`` and ``new_counter`` for each stored or changed key."""
    existing_rows = counters.select(
        *COUNTER_KEY,
        F.col("counter").alias("old_counter"),
        F.lit(True).alias("was_stored"),
    )
    has_no_change = F.col("last_change_id").isNull()
    return existing_rows.join(get_latest_changes(changes), COUNTER_KEY, "full").select(
        *COUNTER_KEY,
        F.col("was_stored").isNotNull().alias("was_stored"),
        "old_counter",
        F.when(has_no_change, F.col("old_counter"))
        .otherwise(F.col("counter"))
        .alias("new_counter"),
    )


def upsert_activities(counters: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert saves into the counter table, ignoring deletes, and add each row's ``outcome``."""
    outcome = (
        F.when(~F.col("was_stored"), "inserted")
        .when(F.col("new_counter").eqNullSafe(F.col("old_counter")), "unchanged")
        .otherwise("updated")
    )
    comparison = compare_changes(counters, changes.filter(F.col("op") == SAVE))
    return comparison.select(
        *COUNTER_KEY, F.col("new_counter").alias("counter"), outcome.alias("outcome")
    )


def delete_activities(counters: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove the rows whose key matches any delete in the change feed."""
    deleted_keys = changes.filter(F.col("op") == DELETE).select(*COUNTER_KEY).distinct()
    return counters.join(deleted_keys, COUNTER_KEY, "left_anti")


def stored_rows(counters: DataFrame, keys: DataFrame) -> DataFrame:
    """Fetch rows from a large table for a batch of distinct keys, pruning the scan by date."""
    return counters.filter(date_range_predicate(keys)).join(
        keys, COUNTER_KEY, "left_semi"
    )


def get_change_outcomes(latest_changes: DataFrame, counters: DataFrame) -> DataFrame:
    """Return each key's latest change with ``is_deleted`` and ``was_stored`` flags."""
    existing_keys = stored_rows(counters, latest_changes).select(
        *COUNTER_KEY, F.lit(True).alias("was_stored")
    )
    return latest_changes.join(existing_keys, COUNTER_KEY, "left").select(
        *COUNTER_KEY,
        "counter",
        F.col("counter").isNull().alias("is_deleted"),
        F.col("was_stored").isNotNull().alias("was_stored"),
        "last_change_id",
        "changed_at",
    )


def lookup_activities(lookups: DataFrame, counters: DataFrame) -> DataFrame:
    """Return each lookup with an ``is_found`` flag and the matching counter, if any."""
    existing_rows = counters.select(
        *COUNTER_KEY, "counter", F.lit(True).alias("is_found")
    )
    return sharded_join(
        lookups, existing_rows, COUNTER_KEY, by="lookup_id", how="left"
    ).select(
        "lookup_id",
        *COUNTER_KEY,
        F.col("is_found").isNotNull().alias("is_found"),
        "counter",
    )
