"""Bulk update and query jobs for the counter table. The source table is never modified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import changes, increments, listing
from tallywatch.plans.outputs import resolve_output_folder
from tallywatch.sources.tables import read_counters, read_table
from tallywatch.sources.versions import publish


def upsert_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert counters by key and publish the result as ``counters``."""
    changes_df = read_table(spark, data_dir, "activity_changes")
    upserted_df = changes.upsert_activities(read_counters(spark, data_dir), changes_df)
    return publish(upserted_df, f"{resolve_output_folder(spark, output_dir)}/counters")


def delete_activities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete counters by key and publish the remaining rows as ``counters``."""
    changes_df = read_table(spark, data_dir, "activity_changes")
    remaining_df = changes.delete_activities(read_counters(spark, data_dir), changes_df)
    return publish(remaining_df, f"{resolve_output_folder(spark, output_dir)}/counters")


def apply_activity_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into ``counters`` and write invalid changes to ``quarantine``."""
    folder = resolve_output_folder(spark, output_dir)
    changes_df = read_table(spark, data_dir, "activity_changes")
    publish(changes.filter_invalid_changes(changes_df), f"{folder}/quarantine")
    merged_df = changes.apply_changes(read_counters(spark, data_dir), changes_df)
    return publish(merged_df, f"{folder}/counters")


def rollup_increments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add valid increments to ``counters``, quarantine invalid ones and return the changed rows."""
    folder = resolve_output_folder(spark, output_dir)
    increments_df = read_table(spark, data_dir, "counter_increments")
    publish(increments.filter_invalid_increments(increments_df), f"{folder}/quarantine")
    totals_df = increments.rollup_increments(
        read_counters(spark, data_dir), increments_df
    )
    return publish(totals_df, f"{folder}/counters").dropna(subset="increments")


def lookup_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up counters by key in bulk and flag which keys were found."""
    lookups_df = read_table(spark, data_dir, "activity_lookups")
    return changes.lookup_activities(lookups_df, read_counters(spark, data_dir))


def page_activities(
    spark: SparkSession,
    data_dir: str,
    page_size: int = listing.PAGE_SIZE,
    order: Sequence[str] = listing.DEFAULT_ORDER,
    page_no: int | None = None,
) -> DataFrame:
    """Paginate the table in a sort order such as 'scenario counter,desc'; return one or all pages."""
    pages_df = listing.page_activities(read_counters(spark, data_dir), page_size, order)
    return (
        pages_df if page_no is None else pages_df.filter(pages_df["page_no"] == page_no)
    )
