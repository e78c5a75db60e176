"""Streaming entry point that responds to each detection request once, as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators import questions
from tallywatch.operators.questions import QUERY_KEY
from tallywatch.schemas import ACTIVITY_KEY
from tallywatch.sources.buckets import Bucketing
from tallywatch.streaming.changes import (
    get_or_create_counter_replica,
    maintain_counters,
)
from tallywatch.streaming.live_table import LiveTable
from tallywatch.streaming.runner import LiveJob, cached, maintain_table

DETECTION_RESULT_SCHEMA = (
    "rows_selected bigint, anomaly_count bigint, latest_anomaly date, revision bigint"
)
RESPONSES_SCHEMA = (
    f"request_id bigint, status string, from_date date, {DETECTION_RESULT_SCHEMA}"
)
SUMMARIES_SCHEMA = (
    f"model_type string, activity_id bigint, from_day int, {DETECTION_RESULT_SCHEMA}"
)


def maintain_responses(
    requests: DataFrame,
    replica: LiveTable,
    output_dir: str,
    interval: str | None = None,
) -> LiveJob:
    """Write one response per request, using the current snapshot of the counter replica.

    A response's ``revision`` is the number of change batches it reflects. Callers often repeat
    queries, so results are cached and models are refitted only for a new revision. Each batch
    reads counters only for the activities in its uncached queries.
    """
    spark = requests.sparkSession
    path = f"{output_dir}/summaries"
    summary_table = LiveTable(
        spark, path, SUMMARIES_SCHEMA, QUERY_KEY, bucketing=Bucketing(ACTIVITY_KEY)
    )
    table = LiveTable(spark, f"{output_dir}/answers", RESPONSES_SCHEMA, ["request_id"])

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        revision = replica.batches_applied()
        with cached(batch) as batch_requests:
            cached_summaries = summary_table.read(
                before=batch_id, near=batch_requests
            ).filter(F.col("revision") == revision)
            new_queries = questions.deduplicate_requests(batch_requests).join(
                cached_summaries, QUERY_KEY, "left_anti"
            )
            results = questions.run_queries(
                new_queries, replica.read(before=revision, near=new_queries)
            )
            new_summaries = questions.summarize_query_results(results).withColumn(
                "revision", F.lit(revision)
            )
            new_summaries = summary_table.update(new_summaries, batch_id).select(
                *cached_summaries.columns
            )
            responses = questions.join_request_summaries(
                batch_requests, cached_summaries.union(new_summaries)
            )
            table.update(responses.withColumn("revision", F.lit(revision)), batch_id)

    return maintain_table(table, requests, interval, apply_batch)


def serve_live(
    requests: DataFrame,
    changes: DataFrame,
    counters: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> LiveJob:
    """Serve requests from a counter replica that is kept up to date by a change stream.

    A response reflects only fully applied change batches and is never updated, even if its request
    is redelivered. Without an ``interval``, all available changes are applied before any requests
    are processed.
    """
    replication_job = maintain_counters(changes, counters, output_dir, interval)
    if interval is None:
        replication_job.wait()
    unique_requests = requests.dropDuplicates(["request_id"])
    response_job = maintain_responses(
        unique_requests,
        get_or_create_counter_replica(counters, output_dir),
        output_dir,
        interval,
    )
    return LiveJob(
        response_job.table, [*replication_job.queries, *response_job.queries]
    )
