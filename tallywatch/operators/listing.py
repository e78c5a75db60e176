"""Sorting, global row numbering and pagination."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.schemas import COUNTER_KEY
from tallywatch.sources.scratch import materialize

PAGE_SIZE = 20
DEFAULT_ORDER = ("counter,desc",)


def with_row_number(
    df: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` by the total ordering ``order``; also return the row count.

    An unpartitioned window would run in a single task. Instead, rows are range-partitioned, sorted
    and numbered within each partition, then offset using the per-partition row counts. The ordering
    is total and the numbers are materialized, so task retries cannot change them.
    """
    id_cols = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(id_cols), "sorted")
    stats_df = sorted_df.groupBy("range").agg(
        F.count("*").alias("rows"), F.min("serial").alias("base")
    )
    partition_stats = stats_df.toArrow().sort_by("range")
    counts = partition_stats["rows"].to_numpy()
    offsets = counts.cumsum() - counts - partition_stats["base"].to_numpy()
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"range": partition_stats["range"], "shift": offsets})
    )
    numbered_df = sorted_df.join(F.broadcast(offsets_df), "range").select(
        *df.columns, (F.col("serial") + F.col("shift")).alias("position")
    )
    return numbered_df, int(counts.sum())


def page_activities(
    counters: DataFrame,
    page_size: int = PAGE_SIZE,
    order: Sequence[str] = DEFAULT_ORDER,
) -> DataFrame:
    """Add each row's zero-based page number and position, plus the total row and page counts.

    Each entry of ``order`` is a column name, optionally followed by ``,asc`` or ``,desc``. Nulls
    sort as the smallest values, and the counter key breaks ties.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    sort_keys = [_parse_sort_key(sort_spec, counters.columns) for sort_spec in order]
    numbered_df, total_rows = with_row_number(counters, [*sort_keys, *COUNTER_KEY])
    position = F.col("position")
    return numbered_df.select(
        *counters.columns,
        F.call_function("div", position, F.lit(page_size)).alias("page_no"),
        (position % page_size).cast("int").alias("page_position"),
        F.lit(total_rows).cast("bigint").alias("total_rows"),
        F.lit((total_rows + page_size - 1) // page_size)
        .cast("bigint")
        .alias("total_pages"),
    )


def _parse_sort_key(sort_spec: str, columns: Sequence[str]) -> Column:
    name, _, direction = sort_spec.partition(",")
    if name not in columns or direction not in ("", "asc", "desc"):
        raise ValueError(
            f"Cannot sort by {sort_spec!r}; name one of {columns}, then ',asc' or ',desc'"
        )
    return F.desc(name) if direction == "desc" else F.asc(name)
