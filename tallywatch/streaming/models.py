"""Score streaming daily counters with models trained on historical data."""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import as_generated_column, zip_named
from tallywatch.operators import forest, kmeans
from tallywatch.operators.encoding import (
    pack_encoded_series,
    default_vocabulary,
    with_calendar,
)
from tallywatch.operators.features import with_change_ratio
from tallywatch.operators.forest import ForestParams
from tallywatch.operators.forest_models import (
    MIN_TRAIN_DAYS,
    MODEL_FILE_OPTIONS,
    fit_forest_models,
    get_last_training_days,
    model_parts,
    score_days,
)
from tallywatch.operators.increments import aggregate_daily_increments
from tallywatch.operators.kmeans import KMeansParams
from tallywatch.operators.packing import pack_days
from tallywatch.operators.series import drop_null_counters
from tallywatch.operators.sharding import repartition_for_compute
from tallywatch.schemas import COUNTER_SCHEMA, COUNTER_KEY, KEY_SCHEMA, SERIES_KEY
from tallywatch.sources.buckets import Bucketing
from tallywatch.streaming.live_table import (
    LiveTable,
    get_or_create_clustered_table,
    get_or_create_table,
)
from tallywatch.streaming.runner import LiveJob, append_to_files, cached, maintain_table

TOTALS_SCHEMA = f"{KEY_SCHEMA}, counter bigint"
SCORES_SCHEMA = (
    f"{TOTALS_SCHEMA}, change_ratio double, score double, score_threshold double, "
    "is_outlier boolean"
)
ASSIGNMENTS_SCHEMA = (
    f"{COUNTER_SCHEMA}, cluster_id int, distance double, cluster_size bigint, "
    "size_threshold bigint, is_anomaly boolean"
)
# Each model is tens of kilobytes, so use small pages to limit read amplification on lookups.
MODEL_BUCKETING = Bucketing(SERIES_KEY, rows_per_page=16)


def maintain_forest_scores(
    increments: DataFrame,
    counters: DataFrame,
    output_dir: str,
    interval: str | None = None,
    params: ForestParams = forest.DEFAULTS,
) -> LiveJob:
    """Maintain an anomaly score for the running total of each day after a series' training data.

    The forests are fitted and stored on the first run. A late increment also changes the ratios of
    subsequent days, so each batch rescores a series from its earliest changed date onward.
    """

    def fit_models(num_partitions: int) -> DataFrame:
        models = fit_forest_models(counters, params, num_partitions)
        return models.filter(F.col("train_days") >= MIN_TRAIN_DAYS)

    spark = increments.sparkSession
    path = f"{output_dir}/models"
    get_num_partitions = partial(model_parts, counters)
    model_table = get_or_create_clustered_table(
        fit_models, get_num_partitions, path, MODEL_BUCKETING, MODEL_FILE_OPTIONS
    )
    totals_table = LiveTable(
        spark,
        f"{output_dir}/totals",
        TOTALS_SCHEMA,
        COUNTER_KEY,
        bucketing=Bucketing(SERIES_KEY),
    )
    table = LiveTable(spark, f"{output_dir}/scores", SCORES_SCHEMA, COUNTER_KEY)
    day = F.col("activity_date")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        updated_totals = totals_table.update(
            batch.withColumnRenamed("added", "counter"), batch_id
        )
        models = model_table.read(near=updated_totals)
        updated_series = (
            updated_totals.groupBy(*SERIES_KEY)
            .agg(F.min(day).alias("earliest"))
            .join(models.select(*SERIES_KEY, "last_days"), SERIES_KEY)
        )
        streamed_days = (
            totals_table.read(near=updated_totals)
            .join(updated_series, SERIES_KEY)
            .filter(day > F.element_at("last_days", -1)["activity_date"])
            .filter(day >= F.date_sub("earliest", params.lookback_days))
            .select(
                *COUNTER_KEY, "counter", (day >= F.col("earliest")).alias("is_affected")
            )
        )
        days = streamed_days.unionByName(
            get_last_training_days(updated_series), allowMissingColumns=True
        )
        affected_days = with_change_ratio(
            days, SERIES_KEY, params.lookback_days
        ).filter("is_affected")
        table.update(score_days(affected_days, models), batch_id)

    return maintain_table(
        table, aggregate_daily_increments(increments), interval, apply_batch
    )


def get_or_create_kmeans_model_table(
    history: DataFrame, output_dir: str, params: KMeansParams = kmeans.DEFAULTS
) -> LiveTable:
    """Return the k-means model table in ``output_dir``, fitted to ``history`` on first use.

    Each model records the ``dates`` it has already processed.
    """
    fitted = kmeans.fit_series(
        pack_encoded_series(history, params.fields), params, keep_centers=True
    )
    dates = F.col("days.activity_date").alias("dates")
    models = fitted.select(*SERIES_KEY, dates, "vocabulary", "centers", "sizes")
    return get_or_create_table(models, f"{output_dir}/models", MODEL_BUCKETING)


def maintain_kmeans_models(
    days: DataFrame,
    history: DataFrame,
    output_dir: str,
    interval: str | None = None,
    params: KMeansParams = kmeans.DEFAULTS,
) -> LiveJob:
    """Assign each new day to its nearest cluster and update that centroid (MacQueen, 1967).

    Each day is applied to its model exactly once, however late it arrives. While a model has fewer
    than ``max_clusters`` clusters, as for a new series, each day initializes a new cluster and is
    never flagged as an anomaly. Days with a null counter are written to ``quarantine``.

    The output table records each day's cluster, with the cluster size and threshold at assignment
    time. Days are processed in date order, so batch boundaries matter only for out-of-order data.
    """
    model_table = get_or_create_kmeans_model_table(history, output_dir, params)
    table = LiveTable(
        days.sparkSession, f"{output_dir}/arrivals", ASSIGNMENTS_SCHEMA, COUNTER_KEY
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        series = _find_unprocessed_days(
            batch, model_table.read(before=batch_id, near=batch), params
        )
        with cached(_update_clusters(series, params)) as updated_models:
            table.update(_explode_assignments(updated_models), batch_id)
            model_table.update(updated_models, batch_id)

    job = maintain_table(table, drop_null_counters(days), interval, apply_batch)
    quarantine_query = append_to_files(
        days.filter("counter IS NULL"), f"{output_dir}/quarantine", interval
    )
    return LiveJob(table, [*job.queries, quarantine_query])


def _find_unprocessed_days(
    batch: DataFrame, models: DataFrame, params: KMeansParams
) -> DataFrame:
    """Return each series that has unprocessed ``days``, with its model (empty for a new series)."""
    model_columns = {
        name: F.coalesce(name, F.array()) for name in ("dates", "centers", "sizes")
    }
    vocabulary = F.coalesce("vocabulary", default_vocabulary(params.fields))
    unprocessed_days = F.filter(
        "days", lambda day: F.array_contains("new_dates", day["activity_date"])
    )
    series = (
        pack_days(repartition_for_compute(batch, SERIES_KEY), SERIES_KEY)
        .join(models, SERIES_KEY, "left")
        .withColumns({**model_columns, "vocabulary": vocabulary})
        .withColumn(
            "new_dates",
            as_generated_column(F.array_except("days.activity_date", "dates")),
        )
        .filter(F.size("new_dates") > 0)
        .withColumns(
            {"days": unprocessed_days, "dates": F.concat("dates", "new_dates")}
        )
    )
    return with_calendar(series.drop("new_dates"), params.fields)


def _update_clusters(series: DataFrame, params: KMeansParams) -> DataFrame:
    """Update each series' centroids and cluster sizes, and add per-day assignments as arrays."""
    max_clusters = params.max_clusters
    rare_percentile = params.rare_percentile

    def partial_fit(points, centers, sizes):
        seed_points, remaining_points = np.split(
            points, [max(max_clusters - len(sizes), 0)]
        )
        assignments = [(len(sizes) + i, 0.0, 0, None) for i in range(len(seed_points))]
        centers = np.array([*centers, *seed_points])
        sizes = np.append(sizes, np.ones(len(seed_points), np.int64))
        rare_rank = math.ceil(len(sizes) * rare_percentile / 100)
        for point in remaining_points:
            offsets = point - centers
            squared_distances = np.einsum("ij,ij->i", offsets, offsets)
            cluster_id = squared_distances.argmin()
            size_threshold = np.sort(sizes)[rare_rank - 1]
            assignments.append(
                (
                    cluster_id,
                    squared_distances[cluster_id] ** 0.5,
                    sizes[cluster_id],
                    size_threshold,
                )
            )
            sizes[cluster_id] += 1
            centers[cluster_id] += offsets[cluster_id] / sizes[cluster_id]
        return list(centers), sizes, *zip(*assignments)

    return kmeans.apply_to_points(
        series,
        partial_fit,
        [F.col("centers"), F.col("sizes")],
        "centers array<array<double>>, sizes array<bigint>, cluster_id array<int>, "
        "distance array<double>, cluster_size array<bigint>, size_threshold array<bigint>",
        consumes=["centers", "sizes"],
    )


def _explode_assignments(updated_models: DataFrame) -> DataFrame:
    assignment_columns = ["cluster_id", "distance", "cluster_size", "size_threshold"]
    days = zip_named(
        day=F.col("days"),
        **{name: F.coalesce(name, F.array()) for name in assignment_columns},
    )
    is_rare = F.coalesce(F.col("cluster_size") < F.col("size_threshold"), F.lit(False))
    exploded = updated_models.select(*SERIES_KEY, F.inline(days))
    return exploded.select(
        *SERIES_KEY, "day.*", *assignment_columns, is_rare.alias("is_anomaly")
    )
