"""Publish table versions atomically, so that readers never see a partial write.

Each run writes a new numbered directory under the table path and adds a commit marker on success.
Readers use the highest committed version, so a rerun replaces the result and an interrupted run
leaves the previous version current. Nothing is renamed or deleted, which suits object stores.
A table supports any number of concurrent readers, but only one writer at a time.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallywatch.sources.tables import resolve_hadoop_path, write_parquet

COMMIT_MARKER = "_COMMITTED"
VERSION_NAME_PATTERN = re.compile(r"v(?P<number>[0-9]+)(-.+)?")


@contextmanager
def new_version(spark: SparkSession, table: str, label: str = "") -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block succeeds."""
    next_version = 1 + max(
        (version for version, _ in _list_versions(spark, table)), default=0
    )
    version_dir = f"{table}/v{next_version:06d}" + (f"-{label}" if label else "")
    yield version_dir
    file_system, marker_path = resolve_hadoop_path(
        spark, f"{version_dir}/{COMMIT_MARKER}"
    )
    file_system.create(marker_path, False).close()


def list_version_folders(spark: SparkSession, table: str) -> list[str]:
    """List all version directories, including uncommitted ones, newest first."""
    return [
        f"{table}/{name}"
        for _, name in sorted(_list_versions(spark, table), reverse=True)
    ]


def is_version_committed(spark: SparkSession, version_dir: str) -> bool:
    """Return whether the version directory has a commit marker."""
    file_system, marker_path = resolve_hadoop_path(
        spark, f"{version_dir}/{COMMIT_MARKER}"
    )
    return file_system.exists(marker_path)


def list_committed_versions(spark: SparkSession, table: str) -> Iterator[str]:
    """Iterate over the committed version directories, newest first."""
    return (
        version_dir
        for version_dir in list_version_folders(spark, table)
        if is_version_committed(spark, version_dir)
    )


def is_published(spark: SparkSession, table: str) -> bool:
    """Return whether the table has a committed version."""
    return any(list_committed_versions(spark, table))


def get_current_version(spark: SparkSession, table: str) -> str:
    """Return the directory of the latest committed version."""
    version_dir = next(list_committed_versions(spark, table), None)
    if version_dir is None:
        raise FileNotFoundError(f"Nothing has been published to {table}")
    return version_dir


def publish(
    df: DataFrame, table: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as a new Parquet version of the table, and read it back."""
    with new_version(df.sparkSession, table) as version_dir:
        return write_parquet(df, version_dir, options)


def publish_if_absent(
    df: DataFrame, table: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Return the table's current version, publishing ``df`` first if there is none."""
    spark = df.sparkSession
    if is_published(spark, table):
        return read_published(spark, table)
    return publish(df, table, options)


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """Read the current version of a Parquet table."""
    return spark.read.parquet(get_current_version(spark, table))


def _list_versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    file_system, path = resolve_hadoop_path(spark, table)
    if not file_system.exists(path):
        return []
    # Streaming jobs create thousands of versions, so fetch their names in a single JVM call.
    apache = spark._jvm.org.apache
    entries = apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(path))
    if not entries:
        return []
    # Each entry starts with the parent path and ends with a comma or the array's closing brace.
    listing = apache.commons.lang3.ArrayUtils.toString(entries)
    names = listing.split(f"{entries[0].getParent().toString()}/")[1:]
    matches = (VERSION_NAME_PATTERN.fullmatch(name[:-1]) for name in names)
    return [(int(match["number"]), match[0]) for match in matches if match]
