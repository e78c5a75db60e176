"""Start and await the streaming queries that maintain a live table.

Given a trigger ``interval`` such as "1 minute", a streaming job runs until it is stopped.
Without one, it processes the available input and terminates, which suits scheduled runs.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywatch.streaming.live_table import LiveTable

FAILURE_POLL_SECONDS = 5
# State is never evicted, so keep it off-heap in RocksDB unless the session overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveJob:
    """A group of streaming queries and the table they maintain."""

    table: LiveTable
    queries: list[StreamingQuery]

    def wait(self) -> DataFrame:
        """Return the table once all queries terminate. If one fails, stop the rest and raise."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    q
                    for q in active_queries
                    if not q.awaitTermination(FAILURE_POLL_SECONDS)
                ]
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        """Stop the queries. Restarting with the same directory resumes from the checkpoints."""
        for query in self.queries:
            query.stop()


def maintain_table(
    table: LiveTable,
    updates: DataFrame,
    interval: str | None,
    apply_batch: Callable[[DataFrame, int], object] | None = None,
) -> LiveJob:
    """Pass each micro-batch's new or changed rows to ``apply_batch`` (default: ``table.update``)."""
    writer = updates.writeStream.outputMode("update").foreachBatch(
        apply_batch or table.update
    )
    return LiveJob(
        table, [_start(table.spark, writer, f"{table.path}/_checkpoint", interval)]
    )


def append_to_files(df: DataFrame, path: str, interval: str | None) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", path)
    return _start(df.sparkSession, writer, f"{path}/_checkpoint", interval)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the block, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config when it starts, so the defaults can be unset afterward.
    with _use_state_store_defaults(spark):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_DEFAULTS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
