"""Bucketed Parquet tables that Spark can join on their keys without a shuffle.

A table is registered in the catalog only while a read or write is being set up, so the folder is
self-contained. It remains readable by any Parquet reader.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywatch.sources.tables import resolve_hadoop_path

PARTS_FILE = "_PARTS"


def write_clustered(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    num_buckets: int,
    sort_by: Sequence[str],
    options: dict[str, str],
) -> None:
    """Write a bucketed table to a new folder.

    Repartition ``df`` into ``num_buckets`` partitions by ``keys`` first to get one file per bucket.
    """
    file_system, path = resolve_hadoop_path(df.sparkSession, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    writer = df.write.format("parquet").bucketBy(num_buckets, *keys).sortBy(*sort_by)
    with _temporary_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, path=file_system.makeQualified(path).toString(), **options
        )
    _, marker_path = resolve_hadoop_path(df.sparkSession, f"{folder}/{PARTS_FILE}")
    with closing(file_system.create(marker_path, False)) as stream:
        stream.writeInt(num_buckets)


def read_clustered(
    spark: SparkSession,
    folder: str,
    keys: Sequence[str],
    schema: StructType | None = None,
) -> DataFrame:
    """Read a folder bucketed by ``keys``, falling back to plain Parquet if it has no marker file."""
    unbucketed_df = (spark.read.schema(schema) if schema else spark.read).parquet(
        folder
    )
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{PARTS_FILE}")
    if not file_system.exists(marker_path):
        return unbucketed_df
    with closing(file_system.open(marker_path)) as stream:
        num_buckets = stream.readInt()
    location = file_system.makeQualified(marker_path.getParent()).toString()
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({unbucketed_df.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS LOCATION {{location}}",
            location=location,
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"tallywatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
