"""K-means anomaly detection jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions.dates import CALENDAR_FIELDS
from tallywatch.operators import (
    kmeans,
    kmeans_models,
    pooled_kmeans,
    reports,
    series_shapes,
)
from tallywatch.operators.features import calendar_features
from tallywatch.operators.kmeans import VERDICT_COLUMNS, KMeansParams
from tallywatch.operators.series import filter_activity, filter_recent_days
from tallywatch.plans.defaults import TODAY, TRAIN_UNTIL, WINDOW_DAYS
from tallywatch.plans.outputs import (
    resolve_output_folder,
    publish_report,
    publish_verdicts,
)
from tallywatch.schemas import COUNTER_KEY
from tallywatch.sources.tables import read_counters
from tallywatch.sources.versions import publish, publish_if_absent


def kmeans_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run detection on every stored day and publish ``all_days`` and ``flagged_days``."""
    results_df = calendar_features(
        kmeans.kmeans_anomalies(read_counters(spark, data_dir))
    )
    columns = [
        *COUNTER_KEY,
        "counter",
        "date_epoch",
        *CALENDAR_FIELDS,
        *VERDICT_COLUMNS,
    ]
    return publish_verdicts(
        results_df.select(*columns), resolve_output_folder(spark, output_dir)
    )


def kmeans_anomalies_recent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Run daily detection on the lookback window only and publish the results under ``today``."""
    recent_df = filter_recent_days(read_counters(spark, data_dir), window_days, today)
    results_df = kmeans.kmeans_anomalies(recent_df)
    return publish_verdicts(
        results_df, resolve_output_folder(spark, output_dir), run_date=today
    )


def kmeans_anomaly_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    activity_id: int | None = None,
    window_days: int = 0,
    today: date = TODAY,
) -> DataFrame:
    """Format each series' anomalous days as text and publish the lines as ``report``."""
    counters_df = filter_activity(read_counters(spark, data_dir), activity_id)
    findings_df = kmeans.kmeans_findings(
        filter_recent_days(counters_df, window_days, today)
    )
    lines_df = reports.format_series_lines(findings_df, reports.kmeans_line)
    return publish_report(lines_df, resolve_output_folder(spark, output_dir))


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every candidate k per series and mark the one with the best silhouette score."""
    return kmeans.k_sweep(read_counters(spark, data_dir))


def kmeans_anomalies_best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection with each series' best k by silhouette score instead of the maximum k."""
    params = KMeansParams(k_policy="silhouette")
    return kmeans.kmeans_anomalies(read_counters(spark, data_dir), params)


def cluster_centers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each series' vocabulary and centroids as ``models`` and return the centroids."""
    models_df = kmeans_models.fit_kmeans_models(read_counters(spark, data_dir))
    published_df = publish(
        models_df, f"{resolve_output_folder(spark, output_dir)}/models"
    )
    return kmeans_models.cluster_centers(published_df)


def kmeans_assign_new_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: date = TRAIN_UNTIL,
) -> DataFrame:
    """Assign every day to a cluster using models trained on data up to ``train_until``.

    The first run saves the models to ``models/<train_until>``; later runs reuse them.
    """
    counters_df = read_counters(spark, data_dir)
    is_new = F.col("activity_date") > train_until
    models_df = kmeans_models.fit_kmeans_models(counters_df.filter(~is_new))
    published_df = publish_if_absent(
        models_df, f"{resolve_output_folder(spark, output_dir)}/models/{train_until}"
    )
    return kmeans_models.assign_days(counters_df, published_df).select(
        *COUNTER_KEY,
        "counter",
        is_new.alias("is_new"),
        "cluster_id",
        F.col("cluster_size").alias("train_size"),
        "size_threshold",
        "is_anomaly",
    )


def activity_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection with one pooled model per activity, so short series are also evaluated."""
    return pooled_kmeans.activity_kmeans(read_counters(spark, data_dir))


def series_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by their weekly seasonality and flag those in rare clusters."""
    return series_shapes.series_shape_clusters(read_counters(spark, data_dir))
