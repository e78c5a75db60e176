"""Isolation forest detector: one forest per series, fitted locally within the series' partition.

A day is an anomaly when its score exceeds the series' threshold and its counter passes the
activity's magnitude gate, i.e. falls outside the activity's outlier bounds. Missing days count as
0. They all have the features (0, 0), so they are fitted as a single weighted point, and an
erroneous date decades away adds no training cost.

The ``scope`` parameter names extra grouping columns, such as a request or a run date, that split
the input into groups which are analyzed independently.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallywatch.functions.arrays import (
    as_generated_column,
    array_tail,
    nearest_rank_percentile,
    zip_named,
)
from tallywatch.functions.dates import days_between_inclusive
from tallywatch.kernels import forest as kernel
from tallywatch.operators.features import LOOKBACK_DAYS, with_change_ratio
from tallywatch.operators.gate import (
    GATE_WIDTH,
    baseline_columns,
    join_gates,
    passes_gate,
    shard_gates,
)
from tallywatch.operators.packing import apply_batch_kernel, pack_days, random_seed
from tallywatch.operators.series import fill_to_next_date, drop_null_counters
from tallywatch.operators.sharding import SHARD, repartition_for_compute, with_shard
from tallywatch.schemas import ACTIVITY_KEY, COUNTER_KEY, SERIES_KEY

FEATURES = ("counter", "change_ratio")


@dataclass(frozen=True)
class ForestParams:
    """Hyperparameters of the isolation forest detector.

    Attributes:
        trees: Trees per forest. Their depth is limited to ``floor(log2 n)`` for ``n`` days.
        sample_percent: Percentage of days sampled for each tree. The count is rounded half up.
        features: Which of ``counter`` and ``change_ratio`` the trees may split on.
        lookback_days: Length of the trailing window for the change ratio.
        score_width: Score threshold, in standard deviations above the series' mean score.
        score_percentile: If set, use this percentile of the series' scores as the threshold instead.
        gate_width: Counter outlier bounds, in standard deviations from the activity's mean.
        seed: Random seed, combined with the series key to make results deterministic.
    """

    trees: int = 100
    sample_percent: int = 90
    features: tuple[str, ...] = FEATURES
    lookback_days: int = LOOKBACK_DAYS
    score_width: float = 2.0
    score_percentile: int | None = None
    gate_width: int = GATE_WIDTH
    seed: int = 0

    def __post_init__(self):
        if self.trees < 1 or self.lookback_days < 1:
            raise ValueError("trees and lookback_days must be at least 1")
        if not 0 < self.sample_percent <= 100:
            raise ValueError("sample_percent must lie between 1 and 100")
        if not self.features or not set(self.features) <= set(FEATURES):
            raise ValueError(f"features must be chosen from {FEATURES}")


DEFAULTS = ForestParams()


def forest_anomalies(
    counters: DataFrame, params: ForestParams = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Return gap-filled days with their score, threshold, ``passes_gate`` and ``is_anomaly``."""
    series = fit_series(pack_gated_series(counters, params, scope), params)
    return with_verdict(unpack_scored_days(series, *scope, "gate")).drop("gate")


def forest_candidates(
    counters: DataFrame, params: ForestParams = DEFAULTS, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``forest_anomalies`` that pass the gate, with the activity's baseline.

    Series with no day that passes the gate are not fitted.
    """
    series = fit_series(
        pack_gated_series(counters, params, scope).filter(has_candidate()), params
    )
    days = with_verdict(unpack_scored_days(series, *scope, "gate")).filter(
        "passes_gate"
    )
    return days.select("*", *baseline_columns("activity")).drop("gate", "passes_gate")


def forest_findings(counters: DataFrame, params: ForestParams = DEFAULTS) -> DataFrame:
    """Return one row per series with its stored ``days``, ``span_days`` and ``anomalies``.

    Anomalies are sorted by date. Series with no day that passes the gate are not fitted.
    """
    series = fit_series(
        pack_gated_series(counters, params), params, only=has_candidate()
    )
    anomalies = F.coalesce(filter_scored_days(is_anomaly), F.array())
    return series.select(*SERIES_KEY, "days", "span_days", anomalies.alias("anomalies"))


def forest_scores(counters: DataFrame, params: ForestParams = DEFAULTS) -> DataFrame:
    """Return gap-filled days with their ``mean_path``, score and score-only ``is_outlier`` flag."""
    series = fit_series(pack_series(counters, params), params)
    days = unpack_scored_days(series, "gap_path", stored_path=F.col("paths"))
    mean_path = F.when(F.col("is_filled"), F.col("gap_path")).otherwise(
        F.col("stored_path")
    )
    return days.select(
        *COUNTER_KEY,
        "counter",
        mean_path.alias("mean_path"),
        "score",
        "score_threshold",
        is_outlier(F.col("score")).alias("is_outlier"),
    )


def pack_series(
    counters: DataFrame, params: ForestParams, num_partitions: int | None = None
) -> DataFrame:
    """Return one row per series with the features of its stored ``days`` and its ``span_days``."""
    return _pack_features(
        repartition_for_compute(
            drop_null_counters(counters), SERIES_KEY, num_partitions
        ),
        SERIES_KEY,
        params,
    )


def pack_gated_series(
    counters: DataFrame,
    params: ForestParams,
    scope: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Pack each series and join its activity's ``gate``, keeping ``carried`` columns on each day.

    Feature computation, packing, gate aggregation and the join share one shuffle by activity and
    shard.
    """
    gate_keys = [*scope, *ACTIVITY_KEY]
    sharded_counters = repartition_for_compute(
        with_shard(drop_null_counters(counters)), [*gate_keys, SHARD]
    )
    series = _pack_features(
        sharded_counters, [*scope, *SERIES_KEY, SHARD], params, *carried
    )
    return join_gates(
        series, shard_gates(sharded_counters, gate_keys, params.gate_width), gate_keys
    )


def with_span(packed: DataFrame) -> DataFrame:
    """Add ``span_days``, the inclusive number of days from a row's first date to its last."""
    first_date, last_date = (
        F.element_at("days", index)["activity_date"] for index in (1, -1)
    )
    return packed.withColumn("span_days", days_between_inclusive(first_date, last_date))


def missing_day_count() -> Column:
    """Return the number of missing days in a packed series."""
    return F.col("span_days") - F.size("days")


def has_candidate() -> Column:
    """Return whether any stored or missing day of a gated series passes the gate."""
    any_stored_day_passes = F.exists("days", lambda day: passes_gate(day["counter"]))
    return any_stored_day_passes | ((missing_day_count() > 0) & passes_gate(F.lit(0)))


def fit_series(
    series: DataFrame,
    params: ForestParams,
    *,
    only: Column | None = None,
    draw: Column | int = 0,
    keep_trees: bool = False,
) -> DataFrame:
    """Fit a forest to each packed series and score the series with it.

    Adds ``scores`` for the stored days, ``gap_score`` for the missing days, ``score_threshold``
    and the ``scores_vary`` flag. These are null where ``only`` is false. ``draw`` offsets the seed
    to produce an independent forest. ``keep_trees`` also returns the tree nodes.
    """
    num_trees = params.trees
    result_schema = "paths array<double>, gap_path double, typical_path double"
    if keep_trees:
        result_schema += ", node_features array<tinyint>, node_values array<double>"
    # Round split thresholds on integer features: the random fraction compresses poorly and does
    # not affect the split.
    day_schema = series.schema["days"].dataType.elementType
    feature_types = (
        [day_schema[name].dataType for name in params.features] if keep_trees else []
    )
    integer_feature_indices = [
        index
        for index, dtype in enumerate(feature_types)
        if isinstance(dtype, IntegralType)
    ]

    def build_training_input(features, missing_count, sample_size, depth_limit, seed):
        # The extra last point represents all missing days, weighted by their count.
        points = np.zeros((len(features), len(features[0]) + 1))
        points[:, :-1] = features
        weights = np.ones(points.shape[1], np.int64)
        weights[-1] = missing_count
        rng = np.random.default_rng(seed)
        return kernel.TrainingInput(
            points, weights, int(sample_size), int(depth_limit), rng
        )

    def fit_batch(batch):
        inputs = [build_training_input(*args) for args in batch]
        expected_paths = kernel.typical_path(
            np.array([item.sample_size for item in inputs])
        )
        for (forest, paths), expected_path in zip(
            kernel.fit_forests(inputs, num_trees, keep_trees), expected_paths
        ):
            for feature_index in integer_feature_indices:
                forest = kernel.round_up_thresholds(forest, feature_index)
            yield paths[:-1], paths[-1], expected_path, *(forest or ())

    sample_size = F.floor((F.col("span_days") * params.sample_percent + 50) / 100)
    series_with_limits = series.withColumns(
        {
            "sample_size": F.greatest(sample_size, F.lit(1)).cast("int"),
            "depth_limit": F.length(F.bin("span_days"))
            - 1,  # floor(log2), without rounding error
        }
    )
    feature_arrays = F.array(
        *(F.col(f"days.{name}").cast("array<double>") for name in params.features)
    )
    kernel_args = [
        feature_arrays if only is None else F.when(only, feature_arrays),
        missing_day_count(),
        F.col("sample_size"),
        F.col("depth_limit"),
        random_seed(SERIES_KEY, params.seed + draw),
    ]
    scored_series = (
        apply_batch_kernel(series_with_limits, fit_batch, kernel_args, result_schema)
        .withColumn(
            "scores", as_generated_column(F.transform("paths", isolation_score))
        )
        .withColumn("gap_score", isolation_score(F.col("gap_path")))
    )
    return _with_threshold(scored_series, params)


def isolation_score(path: Column) -> Column:
    """Return an anomaly score from 0 to 1, higher for paths short relative to ``typical_path``."""
    return F.coalesce(
        F.pow(F.lit(2.0), -F.try_divide(path, "typical_path")), F.lit(0.5)
    )


def is_outlier(score: Column) -> Column:
    """Return whether the score exceeds the series' ``score_threshold``."""
    return score > F.col("score_threshold")


def is_anomaly(counter: Column, score: Column) -> Column:
    """Return whether the counter passes the ``gate`` and the score exceeds ``score_threshold``."""
    return passes_gate(counter) & is_outlier(score)


def with_verdict(days: DataFrame) -> DataFrame:
    """Add ``passes_gate`` and ``is_anomaly`` to scored days that have a ``gate`` column."""
    counter = F.col("counter")
    return days.withColumns(
        {
            "passes_gate": passes_gate(counter),
            "is_anomaly": is_anomaly(counter, F.col("score")),
        }
    )


def filter_scored_days(predicate: Callable[[Column, Column], Column]) -> Column:
    """Filter a fitted series' gap-filled days by ``predicate(counter, score)``, sorted by date."""
    dates = F.col("days.activity_date")
    zero = F.lit(0)
    gap_score = F.col("gap_score")

    def build_gap_day(gap_date: Column) -> Column:
        return F.struct(
            gap_date.alias("activity_date"),
            zero.alias("counter"),
            gap_score.alias("score"),
        )

    matching_days = F.filter(
        _zip_days(), lambda day: predicate(day["counter"], day["score"])
    )
    missing_dates = F.array_except(
        F.sequence(F.array_min(dates), F.array_max(dates)), dates
    )
    matching_and_gap_days = F.sort_array(
        F.concat(matching_days, F.transform(missing_dates, build_gap_day))
    )
    return F.when(predicate(zero, gap_score), matching_and_gap_days).otherwise(
        matching_days
    )


def unpack_scored_days(
    series: DataFrame, *carried: str, **per_day_arrays: Column
) -> DataFrame:
    """Explode fitted series into gap-filled days with ``carried`` and ``per_day_arrays`` columns."""
    zipped_days = _zip_days(
        next_date=array_tail(F.col("days.activity_date")), **per_day_arrays
    )
    stored_days = series.select(
        *carried, *SERIES_KEY, "gap_score", "score_threshold", F.inline(zipped_days)
    )
    score = F.when(F.col("is_filled"), F.col("gap_score")).otherwise(F.col("score"))
    return fill_to_next_date(stored_days).select(
        *carried,
        *COUNTER_KEY,
        "counter",
        "is_filled",
        score.alias("score"),
        "score_threshold",
        *per_day_arrays,
    )


def _pack_features(
    counters: DataFrame, keys: Sequence[str], params: ForestParams, *carried: str
) -> DataFrame:
    days = with_change_ratio(counters, keys, params.lookback_days)
    return with_span(pack_days(days, keys, "change_ratio", *carried))


def _zip_days(**extra: Column) -> Column:
    dates = F.col("days.activity_date")
    counters = F.col("days.counter")
    return zip_named(
        activity_date=dates, counter=counters, score=F.col("scores"), **extra
    )


def _with_threshold(series: DataFrame, params: ForestParams) -> DataFrame:
    gap_scores = F.array_repeat("gap_score", missing_day_count().cast("int"))
    if params.score_percentile is None:
        # Shift by the first score so that, if all scores are equal, the threshold is exactly that score.
        shifted_mean, shifted_mean_square = (
            F.expr(
                f"aggregate(all_scores, 0D, (total, score) -> total + {term}) / span_days"
            )
            for term in ("(score - scores[0])", "pow(score - scores[0], 2)")
        )
        stddev = F.sqrt(F.abs(shifted_mean_square - F.pow(shifted_mean, 2)))
        threshold = F.get("scores", 0) + shifted_mean + params.score_width * stddev
    else:
        threshold = nearest_rank_percentile(
            F.col("all_scores"), params.score_percentile
        )
    scores_vary = F.array_min("all_scores") < F.array_max("all_scores")
    return (
        series.withColumn("all_scores", F.concat("scores", gap_scores))
        .withColumn("scores_vary", scores_vary)
        .withColumn("score_threshold", as_generated_column(threshold))
        .drop("all_scores")
    )
