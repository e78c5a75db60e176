"""Fit one isolation forest for all series, so scores are comparable and cover new series too."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.kernels import forest as kernel
from tallywatch.operators.features import forest_features
from tallywatch.operators.forest import DEFAULTS, ForestParams, isolation_score
from tallywatch.operators.packing import random_fraction
from tallywatch.operators.sharding import repartition_for_compute
from tallywatch.schemas import COUNTER_KEY, SERIES_KEY
from tallywatch.sources.scratch import materialize_and_clean_up, materialize

SCALED_FEATURES = {"counter": "scaled_counter", "change_ratio": "scaled_ratio"}
SAMPLE_SIZE = 256


def shared_forest_scores(
    counters: DataFrame, params: ForestParams = DEFAULTS, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Score every day of the gap-filled series with one forest, using features scaled per series."""
    scored_df = materialize_and_clean_up(
        lambda: _fit_and_score_days(counters, params, sample_size), "shared-scores"
    )
    stats = scored_df.agg(
        (F.avg("score") + params.score_width * F.stddev_pop("score")).alias("limit"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
    ).first()
    threshold_value = stats.highest if stats.lowest == stats.highest else stats.limit
    threshold = F.lit(threshold_value).cast("double")
    return scored_df.withColumns(
        {"score_threshold": threshold, "is_outlier": F.col("score") > threshold}
    )


def _fit_and_score_days(
    counters: DataFrame, params: ForestParams, sample_size: int
) -> DataFrame:
    feature_cols = [SCALED_FEATURES[name] for name in params.features]
    features_df = forest_features(
        repartition_for_compute(counters, SERIES_KEY), params.lookback_days
    )
    features_df = materialize(
        features_df.select(*COUNTER_KEY, *SCALED_FEATURES.values()), "scaled-features"
    )
    points = _sample_training_points(
        features_df, feature_cols, params.trees * sample_size, params.seed
    )
    return _with_score(features_df, feature_cols, points, params, sample_size)


def _sample_training_points(
    df: DataFrame, feature_cols: list[str], size: int, seed: int
) -> np.ndarray:
    """Collect the features of up to ``size`` random rows, the most that all trees can use in total."""
    sample_key = random_fraction(COUNTER_KEY, seed)
    # Pre-filter so that each partition does not send its own ``size`` rows to a single task.
    candidates_df = df.filter(sample_key * df.count() <= 2 * size)
    sample = (
        candidates_df.orderBy(sample_key, *feature_cols)
        .limit(size)
        .select(*feature_cols)
        .toArrow()
    )
    return np.array([column.to_numpy() for column in sample.columns])


def _with_score(
    df: DataFrame,
    feature_cols: list[str],
    points: np.ndarray,
    params: ForestParams,
    sample_size: int,
) -> DataFrame:
    num_points = points.shape[1]
    if not num_points:
        return df.withColumn("score", F.lit(None).cast("double"))

    subsample_size = min(sample_size, num_points)
    weights = np.ones(num_points, np.int64)
    rng = np.random.default_rng(params.seed)
    forest, _ = kernel.fit_forest(
        points,
        weights,
        params.trees,
        subsample_size,
        subsample_size.bit_length() - 1,
        rng,
    )

    @F.arrow_udf("double")
    def mean_path_length(*columns: pa.Array) -> pa.Array:
        return pa.array(
            kernel.mean_path_lengths(
                forest, np.array([column.to_numpy() for column in columns])
            )
        )

    path_cols = {
        "path": mean_path_length(*feature_cols),
        "typical_path": F.lit(float(kernel.typical_path(subsample_size))),
    }
    return (
        df.withColumns(path_cols)
        .withColumn("score", isolation_score(F.col("path")))
        .drop(*path_cols)
    )
