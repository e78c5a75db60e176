"""Store isolation forest models as tables and use them to score new days."""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import zip_named
from tallywatch.functions.dates import date_literal
from tallywatch.kernels import forest as kernel
from tallywatch.operators.features import min_max_scaled, with_change_ratio
from tallywatch.operators.forest import (
    DEFAULTS,
    ForestParams,
    fit_series,
    is_outlier,
    isolation_score,
    missing_day_count,
    pack_series,
)
from tallywatch.operators.packing import apply_kernel, pack_days
from tallywatch.operators.series import fill_gaps
from tallywatch.operators.sharding import (
    get_shuffle_partitions,
    repartition_for_compute,
)
from tallywatch.schemas import COUNTER_KEY, SERIES_KEY
from tallywatch.sources.clustered import read_clustered, write_clustered
from tallywatch.sources.versions import get_current_version, is_published, new_version

MIN_TRAIN_DAYS = 2
FEATURE_LABELS = {"counter": "counter", "change_ratio": "ratio"}
# Each model row is tens of kilobytes, so use small row groups to keep read batches small.
MODEL_FILE_OPTIONS = {"parquet.block.size": str(8 * 2**20), "compression": "zstd"}
# Target number of models per partition. They are sorted in memory during writes and joins.
MODELS_PER_PART = 2_000


def load_or_fit_forest_models(
    counters: DataFrame, table: str, params: ForestParams = DEFAULTS
) -> DataFrame:
    """Load the models in ``table``, fitting them on first use. Joins by series do not shuffle them."""
    spark = counters.sparkSession
    if not is_published(spark, table):
        num_partitions = model_parts(counters)
        with new_version(spark, table) as version_path:
            models = fit_forest_models(counters, params, num_partitions)
            write_clustered(
                models,
                version_path,
                SERIES_KEY,
                num_partitions,
                SERIES_KEY,
                MODEL_FILE_OPTIONS,
            )
    schema = fit_forest_models(counters, params).schema.toNullable()
    return read_clustered(spark, get_current_version(spark, table), SERIES_KEY, schema)


def model_parts(counters: DataFrame) -> int:
    """Return the number of partitions to use for the models fitted on ``counters``."""
    series_count = counters.select(*SERIES_KEY).distinct().count()
    return max(
        get_shuffle_partitions(counters), math.ceil(series_count / MODELS_PER_PART)
    )


def fit_forest_models(
    counters: DataFrame,
    params: ForestParams = DEFAULTS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per series with its fitted forest, threshold, feature ranges and last days.

    Split values are stored in the original, unscaled feature units.
    """
    series = pack_series(counters, params, num_partitions)
    series = series.withColumn("first_date", F.col("days")[0]["activity_date"])
    history_size = F.least(F.size("days"), F.lit(params.lookback_days))
    return fit_series(series, params, keep_trees=True).select(
        *SERIES_KEY,
        "first_date",
        F.col("span_days").alias("train_days"),
        F.slice("days", -history_size, history_size).alias("last_days"),
        F.array(*map(_feature_range, params.features)).alias("feature_ranges"),
        "sample_size",
        "depth_limit",
        "typical_path",
        "score_threshold",
        "scores_vary",
        "node_features",
        "node_values",
    )


def list_trees(models: DataFrame) -> DataFrame:
    """Return one row per tree with its depth, leaf count and min-max scaled root split."""
    leaf_count = F.size("node_features") - F.size(
        F.array_remove("node_features", kernel.LEAF)
    )
    tree_count = 2 * leaf_count - F.size("node_features")
    roots = models.select(
        *SERIES_KEY,
        "sample_size",
        "depth_limit",
        "feature_ranges",
        "node_features",
        F.slice("node_features", 1, tree_count).alias("root_features"),
        F.slice("node_values", 1, tree_count).alias("root_cuts"),
    )
    tree_stats = apply_kernel(
        roots,
        kernel.tree_shapes,
        [F.col("node_features")],
        "tree_depth array<int>, leaf_count array<int>",
        consumes=["node_features"],
    )
    trees = F.arrays_zip("tree_depth", "leaf_count", "root_features", "root_cuts")
    feature = F.get("feature_ranges", F.col("tree.root_features"))
    scaled_split = min_max_scaled(
        F.col("tree.root_cuts"), feature["low"], feature["high"]
    )
    return tree_stats.select("*", F.posexplode(trees).alias("tree_no", "tree")).select(
        *SERIES_KEY,
        "tree_no",
        "sample_size",
        "depth_limit",
        "tree.tree_depth",
        "tree.leaf_count",
        feature["feature"].alias("root_feature"),
        scaled_split.alias("root_cut"),
    )


def get_last_training_days(models: DataFrame) -> DataFrame:
    """Return each model's last training counters, the only history needed to score new days."""
    return models.select(*SERIES_KEY, F.inline("last_days")).select(
        *COUNTER_KEY, "counter"
    )


def score_new_days(
    counters: DataFrame,
    models: DataFrame,
    train_until: date,
    params: ForestParams = DEFAULTS,
) -> DataFrame:
    """Fill gaps and score every day after ``train_until``. Earlier counters are not read."""
    is_new = F.col("activity_date") > date_literal(train_until)
    stored = (
        counters.filter(is_new)
        .select(*COUNTER_KEY, "counter")
        .union(get_last_training_days(models))
    )
    new_days = with_change_ratio(
        fill_gaps(stored), SERIES_KEY, params.lookback_days
    ).filter(is_new)
    return score_days(new_days, models)


def score_days(days: DataFrame, models: DataFrame) -> DataFrame:
    """Score days that have a ``change_ratio`` using their series' forest, without refitting it.

    A series with fewer than two training days has no score and no outliers.
    """

    def compute_path_lengths(features, node_features, node_values):
        return (
            kernel.mean_path_lengths(
                kernel.Forest(node_features, node_values), np.array(features)
            ),
        )

    def get_feature_values(feature: Column) -> Column:
        is_counter = feature["feature"] == FEATURE_LABELS["counter"]
        return F.when(is_counter, F.col("days.counter")).otherwise(
            F.col("days.change_ratio")
        )

    packed = pack_days(
        repartition_for_compute(days, SERIES_KEY), SERIES_KEY, "change_ratio"
    )
    series = packed.join(models.drop("last_days"), SERIES_KEY, "left")
    is_trained = F.col("train_days") >= MIN_TRAIN_DAYS
    node_columns = ["node_features", "node_values"]
    kernel_args = [
        F.when(is_trained, F.transform("feature_ranges", get_feature_values)),
        *map(F.col, node_columns),
    ]
    scored = apply_kernel(
        series,
        compute_path_lengths,
        kernel_args,
        "paths array<double>",
        consumes=node_columns,
    )

    days_with_paths = zip_named(day=F.col("days"), path=F.coalesce("paths", F.array()))
    score = isolation_score(F.col("path"))
    outlier_condition = F.col("scores_vary") & is_outlier(score)
    return scored.select("*", F.inline(days_with_paths)).select(
        *SERIES_KEY,
        "day.*",
        F.zeroifnull("train_days").alias("train_days"),
        F.when(is_trained, score).alias("score"),
        F.when(is_trained, F.col("score_threshold")).alias("score_threshold"),
        F.when(is_trained, outlier_condition).otherwise(False).alias("is_outlier"),
    )


def _feature_range(name: str) -> Column:
    values = F.col("days")[name]
    gap_value = F.when(missing_day_count() > 0, 0.0)
    return F.struct(
        F.lit(FEATURE_LABELS[name]).alias("feature"),
        F.least(F.array_min(values), gap_value).alias("low"),
        F.greatest(F.array_max(values), gap_value).alias("high"),
    )
