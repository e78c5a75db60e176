"""Jobs for the isolation forest detector."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.operators import (
    forest,
    forest_models,
    forest_refresh,
    forest_studies,
    reports,
    shared_forest,
)
from tallywatch.operators.forest_models import MODEL_FILE_OPTIONS
from tallywatch.operators.series import filter_activity, filter_recent_days
from tallywatch.plans.defaults import TODAY, TRAIN_UNTIL, WINDOW_DAYS
from tallywatch.plans.outputs import (
    ALL_DAYS,
    FLAGGED_DAYS,
    resolve_output_folder,
    publish_report,
    publish_verdicts,
)
from tallywatch.sources.tables import read_counters, read_table
from tallywatch.sources.versions import publish, publish_if_absent


def forest_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every day in the full history, and publish ``all_days`` and ``flagged_days``."""
    results_df = forest.forest_anomalies(read_counters(spark, data_dir))
    return publish_verdicts(results_df, resolve_output_folder(spark, output_dir))


def forest_anomalies_recent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Run daily detection on the recent window only, and publish ``flagged_days/<today>``."""
    recent_df = filter_recent_days(read_counters(spark, data_dir), window_days, today)
    flagged_df = (
        forest.forest_candidates(recent_df).filter("is_anomaly").drop("is_anomaly")
    )
    return publish(
        flagged_df, f"{resolve_output_folder(spark, output_dir)}/{FLAGGED_DAYS}/{today}"
    )


def forest_anomaly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    activity_id: int | None = None,
    window_days: int = 0,
    today: date = TODAY,
) -> DataFrame:
    """Render each series' flagged days as text, and publish the lines as ``report``."""
    counters = filter_activity(read_counters(spark, data_dir), activity_id)
    findings = forest.forest_findings(filter_recent_days(counters, window_days, today))
    lines = reports.format_series_lines(findings, reports.forest_line)
    return publish_report(lines, resolve_output_folder(spark, output_dir))


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every day, and flag scores above their series' 95th percentile."""
    params = replace(forest.DEFAULTS, score_percentile=95)
    scored_df = forest.forest_scores(read_counters(spark, data_dir), params)
    return scored_df.withColumnsRenamed(
        {"score_threshold": "p95_threshold", "is_outlier": "above_p95"}
    )


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all days with an outlier score, to show which ones the magnitude gate filters out."""
    results_df = forest.forest_anomalies(read_counters(spark, data_dir))
    return results_df.filter(forest.is_outlier(F.col("score"))).drop("is_anomaly")


def forest_anomaly_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anomaly to its counter level, its change ratio or both."""
    return forest_studies.forest_anomaly_causes(read_counters(spark, data_dir))


def forest_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one forest per series, publish the forests as ``models``, and list their trees."""
    models = forest_models.fit_forest_models(read_counters(spark, data_dir))
    published_models = publish(
        models, f"{resolve_output_folder(spark, output_dir)}/models", MODEL_FILE_OPTIONS
    )
    return forest_models.list_trees(published_models)


def forest_score_new_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: date = TRAIN_UNTIL,
) -> DataFrame:
    """Score the days after ``train_until`` with forests trained on data through that date.

    The first run saves the models to ``models/<train_until>``, and later runs only load them.
    """
    counters = read_counters(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    train_df = counters.filter(F.col("activity_date") <= train_until)
    models = forest_models.load_or_fit_forest_models(
        train_df, f"{output_path}/models/{train_until}"
    )
    return forest_models.score_new_days(counters, models, train_until)


def refresh_forest_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the pending changes into the tables that ``forest_anomalies`` published.

    Only changed series are refitted. If ``output_dir`` has no results yet, it is initialized from
    the original counters. Later runs can apply more change feeds, including late-arriving changes.
    """
    output_path = resolve_output_folder(spark, output_dir)
    table_path = f"{output_path}/{ALL_DAYS}"
    changes_df = read_table(spark, data_dir, "activity_changes")
    publish_if_absent(
        forest.forest_anomalies(read_counters(spark, data_dir)), table_path
    )
    results_df = forest_refresh.refresh_published_results(
        table_path, f"{output_path}/applied_changes", changes_df
    )
    publish(results_df.filter("is_anomaly"), f"{output_path}/{FLAGGED_DAYS}")
    return results_df


def forest_backtest(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    months: int = 6,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Backtest the daily run at recent month ends, to show how results change as data arrives."""
    run_dates = []
    run_date = today + timedelta(days=1)
    for _ in range(months):
        run_date = run_date.replace(day=1) - timedelta(days=1)
        run_dates.append(run_date)
    return forest_studies.forest_backtest(
        read_counters(spark, data_dir), run_dates, window_days
    )


def forest_flag_stability(
    spark: SparkSession, data_dir: str, runs: int = 10
) -> DataFrame:
    """Rerun the detector with different random seeds, to measure how consistently days are flagged."""
    return forest_studies.forest_flag_stability(read_counters(spark, data_dir), runs)


def activity_total_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in each activity's daily total, to catch small shifts in many scenarios."""
    return forest_studies.activity_total_anomalies(read_counters(spark, data_dir))


def event_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous days per user and event type directly from a raw event log."""
    return forest_studies.event_log_anomalies(read_table(spark, data_dir, "events"))


def shared_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all days with one forest, so that scores are comparable across series."""
    return shared_forest.shared_forest_scores(read_counters(spark, data_dir))
