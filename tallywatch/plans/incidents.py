"""Jobs that group anomalous days into incidents and identify their likely causes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import contributions, incidents
from tallywatch.plans.defaults import TODAY
from tallywatch.sources.tables import read_counters


def deviation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive days that exceed the gate threshold, so each incident raises one alert."""
    return incidents.deviation_episodes(read_counters(spark, data_dir))


def outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive days without hits into outages, and estimate the impact of each."""
    return incidents.outage_runs(read_counters(spark, data_dir))


def silent_series(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Find series that have stopped reporting, which the anomaly detectors do not catch."""
    return incidents.silent_series(read_counters(spark, data_dir), today)


def incident_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which many series deviate together, which suggests a common root cause."""
    return incidents.incident_days(read_counters(spark, data_dir))


def top_spikes(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Rank each activity's largest spikes relative to the preceding week."""
    return incidents.top_spikes(read_counters(spark, data_dir), limit)


def scenario_contributions(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """List the scenarios that contribute most to each anomalous daily total of an activity."""
    return contributions.scenario_contributions(read_counters(spark, data_dir), limit)
