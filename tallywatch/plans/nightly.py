"""Nightly pipeline that ingests the day's feeds and runs both anomaly detectors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators.comparison import run_both_detectors
from tallywatch.operators.feeds import Feeds, merge_feeds, collect_rejected_rows
from tallywatch.operators.series import filter_recent_days
from tallywatch.operators.staging import parse_staged_rows
from tallywatch.plans.defaults import FEEDS_UNTIL, WINDOW_DAYS
from tallywatch.plans.outputs import ALL_DAYS, FLAGGED_DAYS, resolve_output_folder
from tallywatch.sources.json_saves import parse_saves
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import read_counters, read_table
from tallywatch.sources.versions import publish


def nightly_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = FEEDS_UNTIL,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Merge all feeds into ``counters`` and run both detectors on the lookback window.

    Rejected rows are written to ``quarantine``, and detection results to ``all_days/<today>`` and
    ``flagged_days/<today>``. The job is idempotent: every run reads the unmodified sources and
    overwrites these tables.
    """
    folder = resolve_output_folder(spark, output_dir)
    payloads_df = read_table(spark, data_dir, "activity_payloads").distinct()
    feeds = Feeds(
        parse_staged_rows(read_table(spark, data_dir, "activity_staging")),
        materialize(parse_saves(payloads_df), "saves"),
        read_table(spark, data_dir, "activity_changes"),
        read_table(spark, data_dir, "counter_increments"),
    )
    publish(collect_rejected_rows(feeds), f"{folder}/quarantine")
    merged_df = publish(
        merge_feeds(read_counters(spark, data_dir), feeds), f"{folder}/counters"
    )

    results_df = run_both_detectors(
        filter_recent_days(merged_df, window_days, today), carried=["source"]
    )
    results_df = publish(
        results_df.fillna({"source": "filled"}), f"{folder}/{ALL_DAYS}/{today}"
    )
    publish(
        results_df.filter("forest_anomaly OR kmeans_anomaly"),
        f"{folder}/{FLAGGED_DAYS}/{today}",
    )
    return results_df
