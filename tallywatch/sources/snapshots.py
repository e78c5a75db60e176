"""Lossless CSV snapshots of the counter table, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.schemas import COUNTER_SCHEMA, COUNTER_KEY
from tallywatch.sources.versions import get_current_version, new_version

MONTH_PARTITION_COLUMN = "month_folder"
# RFC 4180 quoting. An explicit line separator preserves carriage returns inside values.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so each must be small enough for a single task to read.
MAX_ROWS_PER_FILE = 2_000_000


def write_snapshot(counters: DataFrame, table: str) -> None:
    """Publish the counters as a new table version, rebalancing large months across tasks."""
    month = F.substring_index(F.col("activity_date").cast("string"), "-", 2)
    rebalanced = counters.select(
        *COUNTER_KEY, "counter", month.alias(MONTH_PARTITION_COLUMN)
    ).hint("rebalance", MONTH_PARTITION_COLUMN)
    writer = rebalanced.write.options(
        **CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    with new_version(counters.sparkSession, table) as version_dir:
        writer.partitionBy(MONTH_PARTITION_COLUMN).csv(version_dir)


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """Read the current snapshot. Filter on ``month_folder`` for partition pruning."""
    reader = spark.read.schema(
        f"{COUNTER_SCHEMA}, {MONTH_PARTITION_COLUMN} string"
    ).options(**CSV_OPTIONS)
    # CSV does not distinguish null from an empty string, and scenario is never null.
    return reader.csv(get_current_version(spark, table)).fillna({"scenario": ""})
