"""Materialise intermediate tables on shared storage."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallywatch.sources.scratch import materialize_and_clean_up, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, so check page sizes early and keep row groups small to limit
# writer memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "4",
}


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialise a DataFrame to a table that survives executor loss, and read it back.

    Upstream shuffle files are cleaned up as soon as the table is written, so the peak disk usage of
    a multi-step job is that of its largest step rather than the sum of all steps.
    """
    spark = frame.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(frame, purpose, _PARQUET_OPTIONS)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def store_result(build_fn: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialise the result of ``build_fn`` and delete the intermediate tables it created."""
    return materialize_and_clean_up(build_fn, purpose, store)
