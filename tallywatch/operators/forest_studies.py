"""Forest detector variants for other inputs, plus backtesting, stability and feature attribution."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators import forest
from tallywatch.operators.forest import DEFAULTS, ForestParams
from tallywatch.operators.series import as_counters, compute_daily_totals
from tallywatch.schemas import COUNTER_KEY, SERIES_KEY


def activity_total_anomalies(
    counters: DataFrame, params: ForestParams = DEFAULTS
) -> DataFrame:
    """Run the detector with each activity's daily total as its only series."""
    totals = compute_daily_totals(counters).withColumn(
        "scenario", F.col("activity_id").cast("string")
    )
    return forest.forest_anomalies(totals, params).drop("scenario")


def event_log_anomalies(
    events: DataFrame, params: ForestParams = DEFAULTS
) -> DataFrame:
    """Run the detector on daily event counts, with users as activities and types as scenarios."""
    valid_events = events.dropna(subset=["ts", "user_id", "event_type"])
    daily_counts = valid_events.groupBy(
        "user_id", "event_type", F.to_date("ts").alias("day")
    ).count()
    counters = as_counters(daily_counts, "user_id", "event_type", "day", "count")
    days = forest.forest_anomalies(counters, params)
    return days.withColumnsRenamed({"activity_id": "user_id", "scenario": "event_type"})


def forest_backtest(
    counters: DataFrame,
    run_dates: Sequence[date],
    window_days: int,
    params: ForestParams = DEFAULTS,
) -> DataFrame:
    """Return the gate-passing days for each run date, using only data up to that date."""
    start_date = min(run_dates) - timedelta(days=window_days)
    run_inputs = (
        counters.filter(F.col("activity_date").between(start_date, max(run_dates)))
        .withColumn("run_date", F.explode(F.lit(sorted(set(run_dates)))))
        .filter(F.datediff("run_date", "activity_date").between(0, window_days))
    )
    days = forest.forest_candidates(run_inputs, params, scope=["run_date"])
    return days.drop("activity_mean", "activity_sd")


def forest_flag_stability(
    counters: DataFrame, num_runs: int = 10, params: ForestParams = DEFAULTS
) -> DataFrame:
    """Count how many independent runs flag each gate-passing day, and summarize its scores."""
    if num_runs < 1:
        raise ValueError("runs must be at least 1")
    series = forest.pack_gated_series(counters, params).filter(forest.has_candidate())
    replicated = series.withColumn(
        "draw", F.explode(F.sequence(F.lit(0), F.lit(num_runs - 1)))
    )
    fitted = forest.fit_series(replicated, params, draw=F.col("draw"))
    days = forest.with_verdict(forest.unpack_scored_days(fitted, "gate")).filter(
        "passes_gate"
    )
    min_score = F.min("score")
    max_score = F.max("score")
    return days.groupBy(*COUNTER_KEY, "counter", "is_filled").agg(
        F.count_if("is_anomaly").cast("int").alias("votes"),
        min_score.alias("min_score"),
        # Clamp the mean: with equal scores, rounding error can push it just outside [min, max].
        F.greatest(min_score, F.least(F.avg("score"), max_score)).alias("mean_score"),
        max_score.alias("max_score"),
    )


def forest_anomaly_causes(
    counters: DataFrame, params: ForestParams = DEFAULTS
) -> DataFrame:
    """Return each flagged day and whether each single-feature forest also finds it an outlier.

    ``unusual_counter`` indicates an unusual level and ``unusual_change_ratio`` a sudden change. If
    neither is set, only the combination is anomalous. Series with no flagged days are not refitted.
    """
    series = forest.forest_findings(counters, params).filter(F.size("anomalies") > 0)
    outlier_dates = forest.filter_scored_days(
        lambda _, score: forest.is_outlier(score)
    )["activity_date"]
    flag_columns = [f"unusual_{feature}" for feature in params.features]
    for feature, flag_column in zip(params.features, flag_columns):
        single_feature_fit = forest.fit_series(
            series, replace(params, features=(feature,))
        )
        series = single_feature_fit.select(
            *series.columns, outlier_dates.alias(flag_column)
        )
    days = series.select(*SERIES_KEY, F.inline("anomalies"), *flag_columns)
    day = F.col("activity_date")
    return days.withColumns(
        {
            flag_column: F.array_contains(flag_column, day)
            for flag_column in flag_columns
        }
    )
