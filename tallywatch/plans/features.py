"""Jobs that profile the series and build features for the detectors."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators import encoding, features, series, silhouette, sketches
from tallywatch.sources.tables import read_counters


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series: size, date range, gaps and counter range."""
    return series.series_profile(read_counters(spark, data_dir))


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates within each series that have no counter, for use in backfills."""
    return series.missing_dates(read_counters(spark, data_dir))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the missing days in each series."""
    return series.fill_gaps(read_counters(spark, data_dir))


def forest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily isolation forest features: counter and change ratio, raw and scaled."""
    return features.forest_features(read_counters(spark, data_dir))


def calendar_features(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Add epoch time and calendar fields to every row."""
    return features.calendar_features(read_counters(spark, data_dir), time_zone)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which calendar fields vary within each series and are thus selected as features."""
    return encoding.select_features(read_counters(spark, data_dir))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each series' calendar categories with their indexes and one-hot encodings."""
    return encoding.encode_categories(read_counters(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily k-means feature vectors: the counter, then one-hot calendar fields."""
    return encoding.assemble_features(read_counters(spark, data_dir))


def calendar_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each calendar field separates a series' counters."""
    return silhouette.calendar_silhouette(read_counters(spark, data_dir))


def approx_counter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each activity's quartiles and 95th percentile, as robust alternatives to the mean."""
    return sketches.approx_counter_quantiles(read_counters(spark, data_dir))


def approx_active_series(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Estimate per date how many series and activities a detection run would cover."""
    return sketches.approx_active_series(read_counters(spark, data_dir), window_days)
