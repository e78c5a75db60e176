"""Jobs for the magnitude gate (a z-score filter): baselines, outliers and false negatives."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import clipping, gate, gate_studies
from tallywatch.plans.defaults import TODAY
from tallywatch.sources.tables import read_counters, read_table


def activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each activity's mean and standard deviation, which form the gate's baseline."""
    return gate.activity_stats(read_counters(spark, data_dir))


def clipped_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier-robust baselines by sigma clipping until convergence."""
    return clipping.clipped_activity_stats(read_counters(spark, data_dir))


def magnitude_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days far from their activity's mean. The forest can flag only these days."""
    return gate.magnitude_gate(read_counters(spark, data_dir))


def masked_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days that are outliers for their scenario but missed by the activity-level gate."""
    return gate_studies.masked_outliers(read_counters(spark, data_dir))


def weekday_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the gate per series and weekday, to control for weekly seasonality."""
    return gate_studies.weekday_outliers(read_counters(spark, data_dir))


def gate_backtest(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Backtest the gate on each date, using only the data available at the time."""
    return gate_studies.gate_backtest(read_counters(spark, data_dir), window_days)


def gate_sensitivity(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    windows: Sequence[int] = (0, 7, 30, 90, 365),
    widths: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count outliers for each window size and z-score threshold, to tune both per activity."""
    return gate_studies.gate_sensitivity(
        read_counters(spark, data_dir), today, windows, widths
    )


def restated_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days that start or stop passing the gate once the pending changes are applied."""
    changes_df = read_table(spark, data_dir, "activity_changes")
    return gate_studies.restated_gate_verdicts(
        read_counters(spark, data_dir), changes_df
    )
