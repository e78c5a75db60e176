"""Run a batch of detection queries in a single pass, each for one activity from a start date.

The counters are scanned and shuffled once, and each series is packed once. Each query then selects
a suffix of that array. Queries that select the same days of a series share one fit, but each uses
the magnitude gate computed from its own window.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import as_generated_column
from tallywatch.operators import forest, kmeans
from tallywatch.operators.encoding import with_calendar, with_vocabulary
from tallywatch.operators.features import recompute_change_ratios, with_change_ratio
from tallywatch.operators.forest import ForestParams
from tallywatch.operators.gate import join_gates, shard_gates
from tallywatch.operators.kmeans import KMeansParams
from tallywatch.operators.packing import pack_days
from tallywatch.operators.requests import (
    ALL_HISTORY,
    FOREST,
    KMEANS,
    OK,
    from_date,
    validate_requests,
)
from tallywatch.operators.series import drop_null_counters
from tallywatch.operators.sharding import (
    MAX_BROADCAST_ROWS,
    SHARD,
    sharded_join,
    repartition_for_compute,
    with_shard,
)
from tallywatch.schemas import ACTIVITY_KEY, COUNTER_KEY, SERIES_KEY
from tallywatch.sources.scratch import materialize

QUERY_KEY = ["model_type", *ACTIVITY_KEY, "from_day"]
_SHARD_KEY = [*ACTIVITY_KEY, SHARD]


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate valid requests by query key, keeping the lowest request id."""
    valid_df = validate_requests(requests).filter(F.col("status") == OK)
    return valid_df.groupBy(*QUERY_KEY).agg(F.min("request_id").alias("request_id"))


def run_queries(
    queries: DataFrame,
    counters: DataFrame,
    forest_params: ForestParams = forest.DEFAULTS,
    kmeans_params: KMeansParams = kmeans.DEFAULTS,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the ``anomalies`` per query and scenario, detected within each query's own window.

    Anomalies are ordered by date and include their counter and, for the forest, their score.
    """
    queries = materialize(queries.select("request_id", *QUERY_KEY), "questions")
    rows, shard_queries, gate_inputs = _select_query_inputs(
        queries, counters, max_broadcast_rows
    )
    gates = shard_gates(
        gate_inputs, ["request_id", *QUERY_KEY], forest_params.gate_width
    )
    queries_by_model = {
        FOREST: (gates, [F.struct("gate.low", "gate.high").alias("gate")]),
        KMEANS: (shard_queries.filter(F.col("model_type") == KMEANS), []),
    }
    keys = [*SERIES_KEY, SHARD]

    def build_windows(
        model_type: str, pack: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        model_queries, extra_cols = queries_by_model[model_type]
        query_list = F.collect_list(
            F.struct("request_id", "from_day", *extra_cols)
        ).alias("questions")
        grouped_queries = (
            model_queries.groupBy(*_SHARD_KEY)
            .agg(query_list)
            .withColumn("model_type", F.lit(model_type))
        )
        return _split_by_query_window(
            join_gates(
                pack(_filter_to_query_windows(rows, grouped_queries)), grouped_queries
            )
        )

    def pack_with_ratios(df: DataFrame) -> DataFrame:
        ratios_df = with_change_ratio(df, keys, forest_params.lookback_days)
        return pack_days(ratios_df, keys, "change_ratio")

    forest_df = _detect_with_forest(
        build_windows(FOREST, pack_with_ratios), forest_params
    )
    kmeans_df = _detect_with_kmeans(
        build_windows(KMEANS, lambda df: pack_days(df, keys)), kmeans_params
    )
    return forest_df.unionByName(kmeans_df)


def summarize_query_results(results: DataFrame) -> DataFrame:
    """Return the selected row count, anomaly count and latest anomaly date for each query."""
    return results.groupBy(*QUERY_KEY).agg(
        F.sum("rows_selected").alias("rows_selected"),
        F.sum(F.size("anomalies")).alias("anomaly_count"),
        F.max(F.array_max("anomalies.activity_date")).alias("latest_anomaly"),
    )


def join_request_summaries(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return each request's status and, if valid, its summary. Empty windows get zero counts."""
    joined_df = sharded_join(
        validate_requests(requests), summaries, QUERY_KEY, "request_id", "left"
    )
    counts = [
        F.when(F.col("status") == OK, F.zeroifnull(name)).alias(name)
        for name in ("rows_selected", "anomaly_count")
    ]
    return joined_df.select(
        "request_id", "status", from_date(), *counts, "latest_anomaly"
    )


def _select_query_inputs(
    queries: DataFrame, counters: DataFrame, max_broadcast_rows: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the candidate counters, repartitioned by shard, and the queries for each shard.

    Also returns those counters joined to each forest query, since only forest queries need a gate.
    """
    query_count, min_activity_id, max_activity_id, min_from_day = queries.agg(
        F.count("*"), F.min("activity_id"), F.max("activity_id"), F.min("from_day")
    ).first()
    day = F.col("activity_date")
    can_broadcast = query_count <= max_broadcast_rows
    is_recent = day >= F.date_from_unix_date(F.lit(min_from_day))
    is_in_window = F.unix_date(day) >= F.col("from_day")
    rows = drop_null_counters(counters).filter(
        F.col("activity_id").between(min_activity_id, max_activity_id)
    )
    rows = rows.filter(day.isNotNull() if min_from_day == ALL_HISTORY else is_recent)
    if can_broadcast:
        earliest_starts = queries.groupBy(*ACTIVITY_KEY).agg(
            F.min("from_day").alias("from_day")
        )
        rows = rows.join(F.broadcast(earliest_starts), ACTIVITY_KEY).filter(
            is_in_window
        )
    rows = repartition_for_compute(
        with_shard(rows.select(*COUNTER_KEY, "counter")), _SHARD_KEY
    )

    # Reference every column so this branch reuses the same scan and shuffle as the others.
    # Taking the max of whole rows would also work, but requires a sort.
    last_day = F.max(F.when(F.isnotnull("counter") | F.isnotnull("scenario"), day))
    shards = rows.groupBy(*_SHARD_KEY).agg(last_day.alias("activity_date"))
    shard_queries = shards.join(
        F.broadcast(queries) if can_broadcast else queries, ACTIVITY_KEY
    )
    shard_queries = shard_queries.filter(is_in_window).drop("activity_date")
    needs_gate = F.col("model_type") == FOREST
    if can_broadcast:
        gate_inputs = rows.join(F.broadcast(queries.filter(needs_gate)), ACTIVITY_KEY)
    else:
        gate_inputs = rows.join(
            shard_queries.filter(needs_gate).hint("shuffle_hash"), _SHARD_KEY
        )
    return rows, shard_queries, gate_inputs.filter(is_in_window)


def _filter_to_query_windows(rows: DataFrame, grouped_queries: DataFrame) -> DataFrame:
    """Keep the rows within any query window of their shard, to avoid packing unused rows."""
    earliest_starts = grouped_queries.select(
        *_SHARD_KEY, F.array_min("questions.from_day").alias("from_day")
    )
    is_in_window = F.unix_date("activity_date") >= F.col("from_day")
    return join_gates(rows, earliest_starts).filter(is_in_window).drop("from_day")


def _split_by_query_window(series_df: DataFrame) -> DataFrame:
    """Return one row per distinct window of a series' ``days``, with the queries that select it."""

    def with_length(query: Column) -> Column:
        selected_days = F.filter("day_numbers", lambda day: day >= query["from_day"])
        return query.withField("length", F.size(selected_days))

    length = F.col("length")
    day_numbers = F.transform("days.activity_date", F.unix_date)
    return (
        series_df.withColumn("day_numbers", as_generated_column(day_numbers))
        .withColumn(
            "questions", as_generated_column(F.transform("questions", with_length))
        )
        .withColumn(
            "length", F.explode(F.array_remove(F.array_distinct("questions.length"), 0))
        )
        .select(
            "model_type",
            *SERIES_KEY,
            F.slice("days", -length, length).alias("days"),
            F.filter("questions", lambda query: query["length"] == length).alias(
                "questions"
            ),
        )
    )


def _detect_with_forest(windows_df: DataFrame, params: ForestParams) -> DataFrame:
    # A day passes at least one query's gate if and only if it passes the narrowest gate.
    narrowest_gate = F.struct(
        F.array_max("questions.gate.low").alias("low"),
        F.array_min("questions.gate.high").alias("high"),
    )
    days = recompute_change_ratios(F.col("days"), params.lookback_days)
    series_df = forest.with_span(
        windows_df.withColumns({"days": days, "gate": narrowest_gate})
    )
    fitted_df = forest.fit_series(series_df, params, only=forest.has_candidate()).drop(
        "gate"
    )
    anomalies = F.coalesce(forest.filter_scored_days(forest.is_anomaly), F.array())
    return _explode_query_results(fitted_df, F.col("span_days"), anomalies)


def _detect_with_kmeans(windows_df: DataFrame, params: KMeansParams) -> DataFrame:
    fitted_df = kmeans.fit_series(
        with_vocabulary(with_calendar(windows_df, params.fields)), params
    )
    null_score = F.lit(None).cast("double")
    anomalies = F.transform(
        kmeans.rare_cluster_days(), lambda day: day.withField("score", null_score)
    )
    return _explode_query_results(fitted_df, F.size("days"), anomalies)


def _explode_query_results(
    fitted_df: DataFrame, days_examined: Column, anomalies: Column
) -> DataFrame:
    return fitted_df.select("*", F.inline("questions")).select(
        "request_id",
        *QUERY_KEY,
        "scenario",
        F.size("days").alias("rows_selected"),
        days_examined.cast("bigint").alias("days_examined"),
        anomalies.alias("anomalies"),
    )
