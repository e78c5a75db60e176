"""K-means detector: cluster the days of each series and flag those in unusually small clusters.

Each day's feature vector is its unscaled counter plus one-hot encoded calendar fields. Missing days
are not filled and no magnitude gate is applied. MLlib would fit one model per Spark job; here each
series is fitted in the task that holds it, so millions of models need only a single shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import (
    as_generated_column,
    nearest_rank_percentile,
    zip_named,
)
from tallywatch.kernels import kmeans as kernel
from tallywatch.operators.encoding import FIELDS, pack_encoded_series, vocabulary_values
from tallywatch.operators.packing import apply_batch_kernel, apply_kernel, random_seed
from tallywatch.schemas import SERIES_KEY

K_POLICIES = ("max", "silhouette")
VERDICT_COLUMNS = ["cluster_id", "cluster_size", "size_threshold", "is_anomaly"]
# Limits how many series have their feature matrices in memory at once.
SERIES_PER_CALL = 128


@dataclass(frozen=True)
class KMeansParams:
    """Parameters of the k-means detector.

    Attributes:
        max_clusters: Maximum k. A series with fewer days gets one cluster per day.
        k_policy: ``max`` uses the maximum k; ``silhouette`` uses the best-scoring k >= 2.
        max_iterations: Maximum number of Lloyd iterations per fit.
        rare_percentile: A cluster is rare if its size is below this nearest-rank percentile of its
            model's cluster sizes. With 20 clusters, 20 gives the fourth smallest size, matching a
            lower quartile with 5% rank tolerance; 25 gives the exact quartile.
        fields: Calendar fields to encode.
        seed: Random seed, combined with the series key to determine the initial centers.
    """

    max_clusters: int = 20
    k_policy: str = "max"
    max_iterations: int = 20
    rare_percentile: int = 20
    fields: tuple[str, ...] = FIELDS
    seed: int = 0

    def __post_init__(self):
        if self.max_clusters < 2 or self.max_iterations < 1:
            raise ValueError(
                "max_clusters must be at least 2 and max_iterations at least 1"
            )
        if self.k_policy not in K_POLICIES:
            raise ValueError(f"k_policy must be one of {K_POLICIES}")
        if not self.fields or not set(self.fields) <= set(FIELDS):
            raise ValueError(f"fields must be chosen from {FIELDS}")


DEFAULTS = KMeansParams()


def kmeans_anomalies(counters: DataFrame, params: KMeansParams = DEFAULTS) -> DataFrame:
    """Return every stored day with its cluster, cluster size and ``is_anomaly`` flag.

    Under the silhouette policy, ``best_k`` and ``silhouette`` describe the selected clustering.
    """
    score_cols = ["best_k", "silhouette"] if params.k_policy == "silhouette" else []
    fitted_df = fit_series(pack_encoded_series(counters, params.fields), params)
    days_df = unpack_clustered_days(fitted_df, *SERIES_KEY, *score_cols)
    return days_df.select(
        *SERIES_KEY, "activity_date", "counter", *score_cols, *VERDICT_COLUMNS
    )


def kmeans_findings(counters: DataFrame, params: KMeansParams = DEFAULTS) -> DataFrame:
    """Return one row per series with its stored ``days`` and its ``anomalies`` in date order."""
    fitted_df = fit_series(pack_encoded_series(counters, params.fields), params)
    return fitted_df.select(*SERIES_KEY, "days", rare_cluster_days().alias("anomalies"))


def k_sweep(counters: DataFrame, params: KMeansParams = DEFAULTS) -> DataFrame:
    """Fit and score each k from 2 upwards per series. Ties for the best go to the smallest k."""

    def sweep(features, seed):
        fits = kernel.sweep_k(
            features, max_clusters, max_iterations, np.random.default_rng(seed)
        )
        return (
            [fit.labels for fit in fits],
            [fit.squared_error for fit in fits],
            [fit.silhouette for fit in fits],
        )

    max_clusters = params.max_clusters
    max_iterations = params.max_iterations
    sweep_df = apply_to_points(
        pack_encoded_series(counters, params.fields),
        sweep,
        [random_seed(SERIES_KEY, params.seed)],
        "assignments array<array<int>>, squared_error array<double>, silhouette array<double>",
        consumes=["days", "vocabulary"],
    )
    best_index = F.array_position("silhouette", F.array_max("silhouette")) - 1
    fits = F.arrays_zip("assignments", "squared_error", "silhouette")
    return sweep_df.select(
        *SERIES_KEY, best_index.alias("best"), F.posexplode(fits)
    ).select(
        *SERIES_KEY,
        (F.col("pos") + 2).alias("k"),
        "col.*",
        (F.col("pos") == F.col("best")).alias("is_best"),
    )


def apply_to_points(
    packed_df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[Column],
    result_schema: str,
    consumes: Sequence[str] = (),
) -> DataFrame:
    """Like ``apply_kernel``, but pass each row's feature matrix as the first argument."""

    def wrapper(counters, calendar, vocabulary, *args):
        return func(kernel.build_feature_matrix(counters, calendar, vocabulary), *args)

    inputs = [*_point_inputs(), *input_cols]
    return apply_kernel(
        packed_df, wrapper, inputs, result_schema, ["calendar", *consumes]
    )


def fit_series(
    series_df: DataFrame, params: KMeansParams, *, keep_centers: bool = False
) -> DataFrame:
    """Cluster the days of each packed row that has a vocabulary.

    Adds ``labels`` (each day's cluster), the ``sizes`` of the non-empty clusters and the
    ``size_threshold``. With ``keep_centers``, also adds ``centers`` and ``squared_errors``.
    """
    max_clusters = params.max_clusters
    max_iterations = params.max_iterations
    use_silhouette = params.k_policy == "silhouette"
    schema = "labels array<int>, sizes array<bigint>, best_k int, silhouette double"
    if keep_centers:
        schema += ", centers array<array<double>>, squared_errors array<double>"

    def summarize_fit(features, model):
        summary = model.labels, np.bincount(model.labels), model.k, model.silhouette
        if not keep_centers:
            return summary
        squared_errors = ((features - model.centers[model.labels]) ** 2).sum(axis=1)
        return *summary, list(model.centers), np.bincount(model.labels, squared_errors)

    def fit_batch(batch):
        matrices = [kernel.build_feature_matrix(*encoded) for *encoded, _ in batch]
        rngs = [np.random.default_rng(seed) for *_, seed in batch]
        fit_all = kernel.fit_best if use_silhouette else kernel.fit_many
        return map(
            summarize_fit,
            matrices,
            fit_all(matrices, max_clusters, max_iterations, rngs),
        )

    inputs = [*_point_inputs(), random_seed(SERIES_KEY, params.seed)]
    fitted_df = apply_batch_kernel(
        series_df, fit_batch, inputs, schema, ["calendar"], SERIES_PER_CALL
    )
    threshold = as_generated_column(size_threshold(F.col("sizes"), params))
    return fitted_df.withColumn("size_threshold", threshold)


def assign_cluster_labels(packed_df: DataFrame) -> DataFrame:
    """Add ``labels``: for each day, the index of the nearest of the row's ``centers``."""

    def predict(features, centers):
        return (kernel.assign_clusters(features, np.array(centers)).astype(np.int32),)

    model_cols = ["vocabulary", "centers"]
    return apply_to_points(
        packed_df, predict, [F.col("centers")], "labels array<int>", consumes=model_cols
    )


def size_threshold(sizes: Column, params: KMeansParams) -> Column:
    """Return the size below which a cluster is rare. Empty clusters are ignored."""
    return nearest_rank_percentile(F.array_remove(sizes, 0), params.rare_percentile)


def rare_cluster_days() -> Column:
    """Return the days of a fitted row that belong to rare clusters."""

    def is_rare(_: Column, index: Column) -> Column:
        return F.col("sizes")[F.col("labels")[index]] < F.col("size_threshold")

    return F.filter("days", is_rare)


def unpack_clustered_days(fitted_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode labeled rows into one row per day with ``is_anomaly``, which is false if unlabeled."""
    days = zip_named(day=F.col("days"), cluster_id=F.coalesce("labels", F.array()))
    cluster_size = F.col("sizes")[F.col("cluster_id")]
    return fitted_df.select(
        *passthrough_cols, "sizes", "size_threshold", F.inline(days)
    ).select(
        *passthrough_cols,
        "day.*",
        "cluster_id",
        cluster_size.alias("cluster_size"),
        "size_threshold",
        F.coalesce(cluster_size < F.col("size_threshold"), F.lit(False)).alias(
            "is_anomaly"
        ),
    )


def _point_inputs() -> list[Column]:
    """Return the input columns for ``kernel.build_feature_matrix``."""
    encoded_fields = F.expr("transform(map_keys(vocabulary), field -> calendar[field])")
    return [F.col("days.counter"), encoded_fields, vocabulary_values()]
