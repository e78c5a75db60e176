"""Validate detection requests and determine which counters they select.

Requests are never joined directly to counters here. Both are aggregated into a timeline with one
row per activity and date, and running totals over it evaluate all request windows at once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.arrays import as_generated_column
from tallywatch.functions.dates import MIN_EPOCH_DAY, MAX_EPOCH_DAY
from tallywatch.functions.parsing import parse_integer
from tallywatch.operators.series import drop_null_counters
from tallywatch.operators.sharding import sharded_join
from tallywatch.schemas import ACTIVITY_KEY, COUNTER_KEY, SERIES_KEY

# The ``model_type`` values that requests use to select a detector.
FOREST, KMEANS = "isolation_tree", "k_means"
OK = "ok"
BAD_REQUEST = "bad_request"
UNKNOWN_MODEL = "unknown_model"
# Sentinel ``from_day`` earlier than any date. Unlike null, it works in joins and comparisons.
ALL_HISTORY = -(2**31)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``status`` and, if it is 'ok', its window start as ``from_day``."""
    window_days = parse_integer(F.coalesce("window_days", F.lit("0")), "int").cast(
        "bigint"
    )
    start = F.unix_date(F.to_date("requested_at")) - window_days
    from_day = F.when(window_days == 0, ALL_HISTORY).when(
        start.between(MIN_EPOCH_DAY, MAX_EPOCH_DAY), start
    )
    status = (
        F.when(
            F.col("activity_id").isNull() | F.col("model_type").isNull(), BAD_REQUEST
        )
        .when(~F.col("model_type").isin(FOREST, KMEANS), UNKNOWN_MODEL)
        .when(F.col("from_day").isNull(), BAD_REQUEST)
        .otherwise(OK)
    )
    return (
        requests.withColumn("from_day", as_generated_column(from_day.cast("int")))
        .withColumn("status", status)
        .withColumn("from_day", F.when(F.col("status") == OK, F.col("from_day")))
    )


def from_date() -> Column:
    """Convert ``from_day`` to a date, or null for ``ALL_HISTORY``."""
    return F.date_from_unix_date(F.nullif("from_day", F.lit(ALL_HISTORY))).alias(
        "from_date"
    )


def request_outcomes(requests: DataFrame, counters: DataFrame) -> DataFrame:
    """Return each request's status, window start, and number of selected rows and series."""
    validated_df = validate_requests(requests)
    rows = drop_null_counters(counters).withColumn(
        "from_day", F.unix_date("activity_date")
    )
    series_ends = rows.groupBy(*SERIES_KEY).agg(F.max("from_day").alias("from_day"))
    timeline = _count_per_day(
        rows=rows,
        series_ends=series_ends,
        requests=validated_df.filter(F.col("status") == OK),
    )
    reverse_window = Window.partitionBy(*ACTIVITY_KEY).orderBy(F.desc("from_day"))
    totals_df = timeline.withColumns(
        {
            "rows_selected": F.sum("rows").over(reverse_window),
            "series_selected": F.sum("series_ends").over(reverse_window),
        }
    ).filter(F.col("requests") > 0)
    return sharded_join(
        validated_df, totals_df, [*ACTIVITY_KEY, "from_day"], "request_id", "left"
    ).select("request_id", "status", from_date(), "rows_selected", "series_selected")


def requested_rows(requests: DataFrame, counters: DataFrame) -> DataFrame:
    """Return each counter selected by valid requests, with their count and lowest request id."""
    day_key = [*ACTIVITY_KEY, "from_day"]
    rows = drop_null_counters(counters).withColumn(
        "from_day", F.unix_date("activity_date")
    )
    valid_df = (
        validate_requests(requests)
        .filter(F.col("status") == OK)
        .select(*day_key, "request_id")
    )
    timeline = (
        valid_df.unionByName(rows.select(*day_key), allowMissingColumns=True)
        .groupBy(*day_key)
        .agg(
            F.count("request_id").alias("opened"),
            F.min("request_id").alias("first_opened"),
        )
    )
    running_window = Window.partitionBy(*ACTIVITY_KEY).orderBy("from_day")
    request_counts = timeline.select(
        *day_key,
        F.sum("opened").over(running_window).alias("request_count"),
        F.min("first_opened").over(running_window).alias("first_request_id"),
    ).filter(F.col("request_count") > 0)
    selected_df = rows.join(request_counts.hint("merge"), day_key)
    return selected_df.select(
        *COUNTER_KEY, "counter", "request_count", "first_request_id"
    )


def _count_per_day(**dfs: DataFrame) -> DataFrame:
    """Count each DataFrame's rows per activity and ``from_day``, in a column named by keyword."""
    day_key = [*ACTIVITY_KEY, "from_day"]
    tagged_dfs = [
        df.select(*day_key, F.lit(name).alias("kind")) for name, df in dfs.items()
    ]
    counts = [F.count_if(F.col("kind") == name).alias(name) for name in dfs]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*day_key).agg(*counts)
