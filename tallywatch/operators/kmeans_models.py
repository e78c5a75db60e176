"""K-means models as tables that can be persisted and used to score new days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import zip_named
from tallywatch.operators.encoding import pack_calendar_series, pack_encoded_series
from tallywatch.operators.kmeans import (
    DEFAULTS,
    KMeansParams,
    unpack_clustered_days,
    fit_series,
    assign_cluster_labels,
)
from tallywatch.schemas import SERIES_KEY

MODEL_COLUMNS = ["vocabulary", "centers", "sizes", "squared_errors", "size_threshold"]


def fit_kmeans_models(
    counters: DataFrame, params: KMeansParams = DEFAULTS
) -> DataFrame:
    """Return one model row per series, with the vocabulary, centers and sizes needed to score."""
    fitted_df = fit_series(
        pack_encoded_series(counters, params.fields), params, keep_centers=True
    )
    return fitted_df.select(*SERIES_KEY, *MODEL_COLUMNS)


def cluster_centers(models: DataFrame) -> DataFrame:
    """Return one row per series and cluster with its center, size, error and ``is_rare`` flag."""
    clusters = zip_named(
        center=F.col("centers"),
        cluster_size=F.col("sizes"),
        squared_error=F.col("squared_errors"),
    )
    exploded_clusters = F.posexplode(clusters).alias("cluster_id", "cluster")
    return (
        models.select(*SERIES_KEY, "size_threshold", exploded_clusters)
        .select(*SERIES_KEY, "cluster_id", "cluster.*", "size_threshold")
        .withColumn("is_rare", F.col("cluster_size") < F.col("size_threshold"))
    )


def assign_days(counters: DataFrame, models: DataFrame) -> DataFrame:
    """Assign each day to the nearest cluster of its series' model, without refitting.

    ``cluster_size`` counts training days. Days of a series without a model get nulls.
    """
    joined_df = pack_calendar_series(counters).join(
        models.drop("squared_errors"), SERIES_KEY, "left"
    )
    return unpack_clustered_days(assign_cluster_labels(joined_df), *SERIES_KEY)
