"""Run both detectors on the same counters to combine or compare their predictions.

K-means reuses the series packed for the isolation forest, which avoids a second shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.operators import forest, kmeans
from tallywatch.operators.encoding import with_calendar, with_vocabulary
from tallywatch.operators.forest import ForestParams
from tallywatch.operators.kmeans import KMeansParams
from tallywatch.operators.series import date_ordered_window, drop_null_counters
from tallywatch.schemas import COUNTER_KEY, SERIES_KEY

# Counter multiplier used to inject a synthetic anomaly in each trial.
TRIAL_FACTORS = {"spike": 3, "outage": 0}


def detector_agreement(
    counters: DataFrame,
    forest_params: ForestParams = forest.DEFAULTS,
    kmeans_params: KMeansParams = kmeans.DEFAULTS,
) -> DataFrame:
    """Return the dates flagged by each detector and their Jaccard similarity, per series."""
    flagged_dates = _add_kmeans_clusters(
        forest.forest_findings(counters, forest_params), kmeans_params
    ).select(
        *SERIES_KEY,
        F.size("days").cast("bigint").alias("stored_days"),
        F.col("anomalies.activity_date").alias("forest_dates"),
        kmeans.rare_cluster_days()["activity_date"].alias("kmeans_dates"),
    )
    intersection = F.array_intersect("forest_dates", "kmeans_dates")
    union = F.array_union("forest_dates", "kmeans_dates")
    return flagged_dates.withColumns(
        {
            "common_dates": intersection,
            "agreement": F.try_divide(F.size(intersection), F.size(union)),
        }
    )


def run_both_detectors(
    counters: DataFrame,
    forest_params: ForestParams = forest.DEFAULTS,
    kmeans_params: KMeansParams = kmeans.DEFAULTS,
    *,
    scope: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the results of both detectors for every day of the gap-filled series.

    The k-means results and the ``carried`` pass-through columns are null on filled-in days.
    """
    series = forest.pack_gated_series(counters, forest_params, scope, carried)
    fitted_series = _add_kmeans_clusters(
        forest.fit_series(series, forest_params), kmeans_params
    )
    per_day_arrays = {
        "cluster_id": F.col("labels"),
        **{name: F.col("days")[name] for name in carried},
    }
    days = forest.unpack_scored_days(
        fitted_series, *scope, "gate", "sizes", "size_threshold", **per_day_arrays
    )
    days = forest.with_verdict(days).withColumns(
        {
            name: F.when(~F.col("is_filled"), F.col(name))
            for name in [*per_day_arrays, "size_threshold"]
        }
    )
    cluster_size = F.col("sizes")[F.col("cluster_id")]
    return days.select(
        *scope,
        *COUNTER_KEY,
        "counter",
        *carried,
        "score",
        "score_threshold",
        "passes_gate",
        F.col("is_anomaly").alias("forest_anomaly"),
        "cluster_id",
        cluster_size.alias("cluster_size"),
        "size_threshold",
        (cluster_size < F.col("size_threshold")).alias("kmeans_anomaly"),
    )


def detector_recall(
    counters: DataFrame,
    forest_params: ForestParams = forest.DEFAULTS,
    kmeans_params: KMeansParams = kmeans.DEFAULTS,
) -> DataFrame:
    """Inject an anomaly on each series' middle non-zero day and report which detectors flag it.

    Returns one row per trial and series, including the number of other days each detector flags.
    """
    days = run_both_detectors(
        _inject_anomalies(counters),
        forest_params,
        kmeans_params,
        scope=["trial"],
        carried=["is_planted"],
    )
    is_injected = F.col("is_planted").eqNullSafe(True)

    def value_on_injected_day(column: str, alias: str | None = None) -> Column:
        return F.max(F.when(is_injected, F.col(column))).alias(alias or column)

    def count_other_flagged_days(column: str, alias: str) -> Column:
        return F.count_if(F.col(column) & ~is_injected).alias(alias)

    trials = days.groupBy("trial", *SERIES_KEY).agg(
        value_on_injected_day("activity_date", "planted_date"),
        value_on_injected_day("counter", "planted_counter"),
        *map(value_on_injected_day, ["passes_gate", "score", "score_threshold"]),
        value_on_injected_day("forest_anomaly", "forest_found"),
        count_other_flagged_days("forest_anomaly", "forest_others"),
        *map(value_on_injected_day, ["cluster_size", "size_threshold"]),
        value_on_injected_day("kmeans_anomaly", "kmeans_found"),
        count_other_flagged_days("kmeans_anomaly", "kmeans_others"),
    )
    return trials.dropna(subset="planted_date")


def summarize_recall(trials: DataFrame) -> DataFrame:
    """Compute recall on the injected anomalies for each trial and detector."""
    renamed_trials = trials.withColumnsRenamed(
        {"forest_found": "forest", "kmeans_found": "kmeans"}
    )
    outcomes = renamed_trials.unpivot(
        "trial", ["forest", "kmeans"], "detector", "found"
    )
    return outcomes.groupBy("trial", "detector").agg(
        F.count("*").alias("planted_days"),
        F.avg(F.col("found").cast("int")).alias("recall"),
    )


def _add_kmeans_clusters(series: DataFrame, params: KMeansParams) -> DataFrame:
    return kmeans.fit_series(
        with_vocabulary(with_calendar(series, params.fields)), params
    )


def _inject_anomalies(counters: DataFrame) -> DataFrame:
    """Replicate the counters per ``trial``, scaling the day marked ``is_planted`` by its factor."""
    counter = F.col("counter").cast("bigint")
    running_nonzero_count = F.count_if(counter != 0).over(date_ordered_window())
    total_nonzero_count = F.count_if(counter != 0).over(Window.partitionBy(*SERIES_KEY))
    factors = F.create_map(
        *(F.lit(item) for entry in TRIAL_FACTORS.items() for item in entry)
    )
    return (
        drop_null_counters(counters)
        .withColumn(
            "is_planted",
            (counter != 0) & (running_nonzero_count == F.ceil(total_nonzero_count / 2)),
        )
        .select("*", F.explode(factors).alias("trial", "factor"))
        .withColumn(
            "counter",
            counter * F.when(F.col("is_planted"), F.col("factor")).otherwise(1),
        )
    )
