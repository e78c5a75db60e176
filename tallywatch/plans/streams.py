"""Streaming jobs. Each processes the available files, or keeps running on a trigger ``interval``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.operators.changes import get_change_outcomes
from tallywatch.plans.defaults import TRAIN_UNTIL
from tallywatch.plans.outputs import resolve_output_folder
from tallywatch.sources.tables import read_counters, stream_table
from tallywatch.streaming import changes, features, increments, models, requests


def stream_daily_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily counters from a stream that may contain late or duplicate increments."""
    increments_df = stream_table(spark, data_dir, "counter_increments")
    return increments.maintain_daily_counters(
        increments_df, resolve_output_folder(spark, output_dir), interval
    ).wait()


def stream_gate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit intraday alerts when a running total falls outside its activity's baseline range."""
    increments_df = stream_table(spark, data_dir, "counter_increments")
    counters_df = read_counters(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return increments.maintain_gate_alerts(
        increments_df, counters_df, folder, interval
    ).wait()


def stream_silences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect series with a gap of more than one day between increments."""
    increments_df = stream_table(spark, data_dir, "counter_increments")
    return increments.maintain_activity_gaps(
        increments_df, resolve_output_folder(spark, output_dir), interval
    ).wait()


def stream_forest_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score the running totals of new days with isolation forests trained on historical data."""
    increments_df = stream_table(spark, data_dir, "counter_increments")
    counters_df = read_counters(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return models.maintain_forest_scores(
        increments_df, counters_df, folder, interval
    ).wait()


def stream_apply_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply changes to a replica of the counter table and return the outcome per changed key."""
    changes_df = stream_table(spark, data_dir, "activity_changes")
    counters_df = read_counters(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return get_change_outcomes(
        changes.maintain_counters(changes_df, counters_df, folder, interval).wait(),
        counters_df,
    )


def stream_activity_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each activity's baseline statistics as counters are upserted and deleted."""
    changes_df = stream_table(spark, data_dir, "activity_changes")
    counters_df = read_counters(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return (
        changes.maintain_activity_stats(changes_df, counters_df, folder, interval)
        .wait()
        .drop("moments")
    )


def stream_change_ratio(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain change ratios as counters arrive, recomputing them for late-arriving data."""
    counters_df = stream_table(spark, data_dir, "daily_activities")
    job = features.maintain_change_ratios(
        counters_df, resolve_output_folder(spark, output_dir), interval
    )
    return job.wait().drop("trailing_days")


def stream_kmeans_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    train_until: date = TRAIN_UNTIL,
) -> DataFrame:
    """Update each series' centroids incrementally and flag new days assigned to rare clusters.

    The first run fits the models on the data up to ``train_until`` that is available at that time.
    All other rows are treated as new data, including late-arriving rows with an earlier date.
    """
    counters_df = stream_table(spark, data_dir, "daily_activities")
    history_df = read_counters(spark, data_dir).filter(
        F.col("activity_date") <= train_until
    )
    folder = resolve_output_folder(spark, output_dir)
    return models.maintain_kmeans_models(
        counters_df, history_df, folder, interval
    ).wait()


def stream_detect_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Serve detection requests as they arrive, with exactly-once semantics."""
    requests_df = stream_table(spark, data_dir, "anomaly_requests")
    folder = resolve_output_folder(spark, output_dir)
    counter_replica = changes.get_or_create_counter_replica(
        read_counters(spark, data_dir), folder
    )
    return (
        requests.maintain_responses(requests_df, counter_replica, folder, interval)
        .wait()
        .drop("revision")
    )


def serve_live_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    requests_table: str = "anomaly_requests",
) -> DataFrame:
    """Serve detection requests from a table that receives concurrent upserts and deletes.

    As in a database, visibility follows arrival order: a response reflects exactly the changes
    applied before its request was picked up. ``requested_at`` only determines the request's
    window, and ``changed_at`` only orders changes to the same key. Without an ``interval``, all
    pending changes are applied before any pending requests are processed.
    """
    requests_df = stream_table(spark, data_dir, requests_table)
    changes_df = stream_table(spark, data_dir, "activity_changes")
    counters_df = read_counters(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return requests.serve_live(
        requests_df, changes_df, counters_df, folder, interval
    ).wait()
