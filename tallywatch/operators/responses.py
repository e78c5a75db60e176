"""Build the response to each detection request: a response code and lines of text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.listing import with_row_number
from tallywatch.operators.questions import QUERY_KEY, run_queries, deduplicate_requests
from tallywatch.operators.reports import LINE_SEPARATOR, forest_line, kmeans_line
from tallywatch.operators.requests import (
    BAD_REQUEST,
    FOREST,
    OK,
    UNKNOWN_MODEL,
    validate_requests,
)
from tallywatch.operators.sharding import broadcast_or_sharded_join, sharded_join
from tallywatch.sources.scratch import materialize

# Callers depend on these response codes and this message.
SUCCESS, REFUSED = 200, 400
UNKNOWN_MODEL_LINE = "No such type exists in the code"
LINES_PER_PART = 10_000


def route_requests(requests: DataFrame) -> DataFrame:
    """Add ``response_id``: the lowest id among valid duplicates, or an invalid request's own id."""
    queries = deduplicate_requests(requests).withColumnRenamed(
        "request_id", "response_id"
    )
    routed_df = sharded_join(
        validate_requests(requests), queries, QUERY_KEY, "request_id", "left"
    )
    response_id = F.coalesce("response_id", "request_id").alias("response_id")
    return routed_df.select("request_id", response_id, "status", *QUERY_KEY)


def build_response_lines(routed_df: DataFrame, counters: DataFrame) -> DataFrame:
    """Return each response's lines, numbered by scenario and date. Every response has at least one.

    Responses for large activities can be very large, so lines are numbered by a distributed sort.
    """
    response_key = [F.col("response_id").alias("request_id"), "status", *QUERY_KEY]
    responses = routed_df.groupBy(*response_key).agg(
        F.count("*").alias("request_count")
    )
    results = run_queries(responses.filter(F.col("status") == OK), counters)
    day = F.col("day")
    line = F.when(F.col("model_type") == FOREST, forest_line(day)).otherwise(
        kmeans_line(day)
    )
    anomalies_df = results.withColumn("day", F.explode("anomalies")).select(
        "request_id", "scenario", "day.activity_date", line.alias("line")
    )
    order = ["request_id", "scenario", "activity_date"]
    lines_df, _ = with_row_number(materialize(anomalies_df, "response-lines"), order)

    first_positions = lines_df.groupBy("request_id").agg(
        F.min("position").alias("first")
    )
    code = F.when(F.col("status") == BAD_REQUEST, REFUSED).otherwise(SUCCESS)
    headers = responses.join(first_positions, "request_id", "left").withColumn(
        "response_code", code
    )
    headers = materialize(headers.drop(*QUERY_KEY), "responses")
    anomaly_lines = broadcast_or_sharded_join(
        lines_df, headers, ["request_id"], by="scenario"
    ).withColumn("line_no", F.col("position") - F.col("first") + 1)
    message = F.when(F.col("status") == UNKNOWN_MODEL, UNKNOWN_MODEL_LINE).otherwise("")
    fallback_lines = headers.filter("first IS NULL").withColumns(
        {"line_no": F.lit(1), "line": message}
    )
    columns = ["request_id", "line_no", "request_count", "response_code", "line"]
    return anomaly_lines.select(*columns).union(fallback_lines.select(*columns))


def build_response_texts(
    lines_df: DataFrame, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Return each response's text in bounded-size parts that concatenate to the full text."""
    part_no = F.floor((F.col("line_no") - 1) / lines_per_part) + 1
    fragment = F.concat(
        F.when(F.col("line_no") > 1, LINE_SEPARATOR).otherwise(""), "line"
    )
    fragments = F.sort_array(
        F.collect_list(F.struct("line_no", fragment.alias("piece")))
    )["piece"]
    parts = lines_df.groupBy("request_id", "response_code", part_no.alias("part_no"))
    return parts.agg(F.array_join(fragments, "").alias("text"))
