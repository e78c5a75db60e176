"""Job output locations and publishing helpers shared by both detectors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators.reports import build_report_bodies
from tallywatch.sources.scratch import new_scratch_path
from tallywatch.sources.text_reports import write_text_report
from tallywatch.sources.versions import publish

ALL_DAYS = "all_days"
FLAGGED_DAYS = "flagged_days"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path on shared storage."""
    return output_dir or new_scratch_path(spark, "output")


def publish_verdicts(
    results_df: DataFrame, folder: str, run_date: date | None = None
) -> DataFrame:
    """Publish ``all_days`` and ``flagged_days``, each in a ``run_date`` subfolder if given."""
    suffix = f"/{run_date}" if run_date else ""
    published_df = publish(results_df, f"{folder}/{ALL_DAYS}{suffix}")
    publish(published_df.filter("is_anomaly"), f"{folder}/{FLAGGED_DAYS}{suffix}")
    return published_df


def publish_report(series_lines_df: DataFrame, folder: str) -> DataFrame:
    """Publish per-series report lines as a table and as text files; return the report bodies."""
    published_df = publish(series_lines_df, f"{folder}/report_lines")
    write_text_report(published_df, f"{folder}/report")
    return build_report_bodies(published_df)
