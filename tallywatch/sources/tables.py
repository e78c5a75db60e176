"""Read and write Parquet tables. An input table is a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.schemas import TABLE_SCHEMAS

# Split a backlog into micro-batches so that little work is lost if the query stops.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the counter table."""
    return read_table(spark, data_dir, "daily_activities")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up files as they are added to it."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The file source treats a plain path as a directory, whereas a glob also matches a single file.
    path_glob = f"{data_dir}/{{{name}}}.parquet"
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path_glob)


def write_parquet(
    frame: DataFrame, folder: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to a directory that must not already exist, and read it back."""
    frame.write.options(**(options or {})).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or cloud storage location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
