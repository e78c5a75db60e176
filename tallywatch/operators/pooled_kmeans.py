"""K-means detector that fits one model per activity, pooling all of its scenarios.

Every activity uses the same algorithm. Initial centers are chosen from a weighted sample stratified
by counter magnitude, then Lloyd iterations run over all rows until the centers converge. Integer
sums are exact, so the result does not depend on where they are computed: an activity that fits in
one task is clustered there, while larger ones share distributed passes over blocks of their rows.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.arrays import as_generated_column
from tallywatch.functions.moments import EXACT_DECIMAL_TYPE
from tallywatch.kernels import kmeans as kernel
from tallywatch.operators import kmeans
from tallywatch.operators.encoding import (
    build_pooled_vocabulary,
    with_calendar,
    with_vocabulary,
)
from tallywatch.operators.kmeans import DEFAULTS, VERDICT_COLUMNS, KMeansParams
from tallywatch.operators.packing import pack_days, random_seed
from tallywatch.operators.series import drop_null_counters
from tallywatch.operators.sharding import (
    broadcast_or_sharded_join,
    repartition_for_compute,
)
from tallywatch.schemas import ACTIVITY_KEY, COUNTER_KEY
from tallywatch.sources.scratch import materialize_and_clean_up, materialize

MAX_ROWS_PER_TASK = 100_000
ROWS_PER_BLOCK = 2_000
# Each model is about 10 kB.
MAX_BROADCAST_MODELS = 2_000
# Sample up to 128 random rows per magnitude bucket, with 4 buckets per doubling of the counter.
MAGNITUDES_PER_DOUBLING = 4
ROWS_PER_MAGNITUDE = 128


def activity_kmeans(
    counters: DataFrame,
    params: KMeansParams = DEFAULTS,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return every stored row with its cluster in the activity's model and ``is_anomaly`` flag.

    ``max_rows_per_task`` only selects the execution strategy and never changes the result.
    """
    if params.k_policy != "max":
        raise ValueError("Pooled models always use the largest k")
    df = drop_null_counters(counters).select(*COUNTER_KEY, "counter")
    large_activities = (
        df.groupBy(*ACTIVITY_KEY).count().filter(F.col("count") > max_rows_per_task)
    )
    large_activities = materialize(large_activities, "large-activities")
    if large_activities.isEmpty():
        return _unpack_days(_fit_in_task(df, params), params)
    joined_df = broadcast_or_sharded_join(
        df, large_activities, ACTIVITY_KEY, by="scenario", how="left"
    )
    small_fits = _fit_in_task(joined_df.filter(F.col("count").isNull()), params)
    large_fits = _fit_in_blocks(joined_df.dropna(subset="count"), params)
    return _unpack_days(small_fits, params).unionByName(
        _unpack_days(large_fits, params)
    )


def _unpack_days(labeled_df: DataFrame, params: KMeansParams) -> DataFrame:
    threshold = as_generated_column(kmeans.size_threshold(F.col("sizes"), params))
    days_df = kmeans.unpack_clustered_days(
        labeled_df.withColumn("size_threshold", threshold), *ACTIVITY_KEY
    )
    return days_df.select(*COUNTER_KEY, "counter", *VERDICT_COLUMNS)


def _with_sampling_keys(df: DataFrame, params: KMeansParams) -> DataFrame:
    """Add each row's ``magnitude`` bucket and ``ticket``, its random sort key for sampling."""
    counter = F.col("counter").cast("double")
    magnitude = F.signum(counter) * F.ceil(
        F.log2(F.abs(counter) + 1) * MAGNITUDES_PER_DOUBLING
    )
    sample_key = random_seed(COUNTER_KEY, params.seed)
    return df.withColumns({"magnitude": magnitude.cast("int"), "ticket": sample_key})


def _fit_in_task(df: DataFrame, params: KMeansParams) -> DataFrame:
    max_clusters = params.max_clusters
    max_iterations = params.max_iterations

    def fit(features, magnitudes, sample_keys, seed):
        weights = np.zeros(len(features))
        for magnitude in np.unique(magnitudes):
            stratum = np.flatnonzero(magnitudes == magnitude)
            sampled = stratum[np.argsort(sample_keys[stratum])[:ROWS_PER_MAGNITUDE]]
            weights[sampled] = len(stratum) / len(sampled)
        rng = np.random.default_rng(seed)
        sampled = weights > 0
        initial_centers = kernel.start(
            features[sampled], weights[sampled], max_clusters, rng
        )
        labels, _ = kernel.run_lloyd(features, initial_centers, max_iterations)
        return labels, np.bincount(labels)

    keyed_df = _with_sampling_keys(repartition_for_compute(df, ACTIVITY_KEY), params)
    packed_df = pack_days(keyed_df, ACTIVITY_KEY, "ticket", "magnitude", "scenario")
    return kmeans.apply_to_points(
        with_vocabulary(with_calendar(packed_df, params.fields)),
        fit,
        [
            F.col("days.magnitude"),
            F.col("days.ticket"),
            random_seed(ACTIVITY_KEY, params.seed),
        ],
        "labels array<int>, sizes array<bigint>",
    )


def _fit_in_blocks(df: DataFrame, params: KMeansParams) -> DataFrame:
    block_id = F.pmod(F.xxhash64(*COUNTER_KEY), F.ceil(F.col("count") / ROWS_PER_BLOCK))
    keys = [*ACTIVITY_KEY, "block"]
    packed_df = pack_days(
        repartition_for_compute(df.withColumn("block", block_id), keys),
        keys,
        "scenario",
    )
    blocks = with_calendar(materialize(packed_df, "blocks"), params.fields)
    models = materialize_and_clean_up(
        lambda: _run_lloyd_iterations(blocks, _initialize_models(df, params), params),
        "models",
    )
    return kmeans.assign_cluster_labels(_join_models(blocks, models))


def _run_lloyd_iterations(
    blocks: DataFrame, initial_models: DataFrame, params: KMeansParams
) -> DataFrame:
    """Run distributed Lloyd iterations, excluding each activity once its centers converge."""
    active_df = materialize(initial_models, "centers")
    finished_dfs = []
    for iteration in range(params.max_iterations + 1):
        stats_df = materialize(_compute_cluster_stats(blocks, active_df), "centers")
        is_last = F.lit(iteration == params.max_iterations)
        is_finished = is_last | (F.col("means") == F.col("centers"))
        finished_dfs.append(stats_df.filter(is_finished).drop("means"))
        active_df = stats_df.filter(~is_finished).select(
            *ACTIVITY_KEY, "vocabulary", "means"
        )
        active_df = active_df.withColumnRenamed("means", "centers")
        if active_df.isEmpty():
            break
    return reduce(DataFrame.unionByName, finished_dfs)


def _join_models(blocks: DataFrame, models: DataFrame) -> DataFrame:
    return broadcast_or_sharded_join(
        blocks, models, ACTIVITY_KEY, "block", max_broadcast_rows=MAX_BROADCAST_MODELS
    )


def _initialize_models(df: DataFrame, params: KMeansParams) -> DataFrame:
    max_clusters = params.max_clusters

    def init_centers(features, weights, seed):
        return (
            list(
                kernel.start(
                    features, weights, max_clusters, np.random.default_rng(seed)
                )
            ),
        )

    keyed_df = _with_sampling_keys(df, params)
    stratum_key = [*ACTIVITY_KEY, "magnitude"]
    weight = F.greatest(F.count("*") / ROWS_PER_MAGNITUDE, F.lit(1.0))
    sample_rank = F.row_number().over(
        Window.partitionBy(*stratum_key).orderBy("ticket")
    )
    sample_df = (
        keyed_df.withColumn("place", sample_rank)
        .filter(F.col("place") <= ROWS_PER_MAGNITUDE)
        .join(keyed_df.groupBy(*stratum_key).agg(weight.alias("weight")), stratum_key)
    )
    packed_df = with_calendar(
        pack_days(sample_df, ACTIVITY_KEY, "ticket", "weight"), params.fields
    )
    return kmeans.apply_to_points(
        packed_df.join(
            build_pooled_vocabulary(df, ACTIVITY_KEY, params.fields), ACTIVITY_KEY
        ),
        init_centers,
        [F.col("days.weight"), random_seed(ACTIVITY_KEY, params.seed)],
        "centers array<array<double>>",
        consumes=["days"],
    )


def _compute_cluster_stats(blocks: DataFrame, models: DataFrame) -> DataFrame:
    """Assign all rows and return the ``centers``, ``sizes`` and ``means`` of non-empty clusters."""

    def compute_partial_sums(features, centers):
        labels = kernel.assign_clusters(features, np.array(centers))
        augmented = np.column_stack([np.ones(len(features)), features])
        return (
            list(kernel.cluster_sums(augmented, labels, len(centers)).astype(np.int64)),
        )

    def collect_sorted(sort_col: str, value: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct(sort_col, value.alias("value"))))[
            "value"
        ]

    partial_sums = kmeans.apply_to_points(
        _join_models(blocks, models),
        compute_partial_sums,
        [F.col("centers")],
        "sums array<array<bigint>>",
        consumes=["days", "vocabulary", "centers"],
    )
    # Each cluster's totals array holds its size followed by the sum of its feature vectors.
    size = F.col("totals")[0]
    mean = F.transform(
        F.slice("totals", 2, F.size("totals")), lambda total: total / size
    )
    stats_df = (
        partial_sums.select(
            *ACTIVITY_KEY, F.posexplode("sums").alias("cluster_id", "sums")
        )
        .select(*ACTIVITY_KEY, "cluster_id", F.posexplode("sums").alias("axis", "part"))
        .groupBy(*ACTIVITY_KEY, "cluster_id", "axis")
        .agg(
            F.sum(F.col("part").cast(EXACT_DECIMAL_TYPE)).cast("double").alias("total")
        )
        .repartition(*ACTIVITY_KEY)
        .groupBy(*ACTIVITY_KEY, "cluster_id")
        .agg(collect_sorted("axis", F.col("total")).alias("totals"))
        .filter(size > 0)
        .groupBy(*ACTIVITY_KEY)
        .agg(
            collect_sorted("cluster_id", F.col("cluster_id")).alias("occupied"),
            collect_sorted("cluster_id", size.cast("bigint")).alias("sizes"),
            collect_sorted("cluster_id", mean).alias("means"),
        )
    )
    centers = F.transform("occupied", lambda cluster_id: F.col("centers")[cluster_id])
    return stats_df.join(models, ACTIVITY_KEY).select(
        *ACTIVITY_KEY, "vocabulary", centers.alias("centers"), "sizes", "means"
    )
