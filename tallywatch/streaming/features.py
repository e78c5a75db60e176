"""Update change ratios incrementally from daily counters that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.features import LOOKBACK_DAYS, with_change_ratio
from tallywatch.operators.series import drop_null_counters
from tallywatch.schemas import COUNTER_SCHEMA, COUNTER_KEY, SERIES_KEY
from tallywatch.sources.buckets import Bucketing
from tallywatch.streaming.live_table import LiveTable
from tallywatch.streaming.runner import LiveJob, maintain_table

RATIOS_SCHEMA = (
    f"{COUNTER_SCHEMA}, trailing_days int, trailing_mean double, change_ratio double"
)


def maintain_change_ratios(
    counters: DataFrame,
    output_dir: str,
    interval: str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> LiveJob:
    """Maintain each stored day's trailing mean and change ratio. Each key must arrive only once.

    A batch recomputes only the rows it can affect: those up to ``lookback_days`` after its dates,
    and those at the start of a series, whose partial windows grow when earlier dates arrive.
    """
    spark = counters.sparkSession
    path = f"{output_dir}/change_ratios"
    table = LiveTable(
        spark, path, RATIOS_SCHEMA, COUNTER_KEY, bucketing=Bucketing(SERIES_KEY)
    )
    day = F.col("activity_date")
    earliest = F.col("earliest")
    has_partial_window = F.col("trailing_days") < lookback_days
    is_in_range = day.between(
        F.date_sub(earliest, lookback_days), F.date_add("latest", lookback_days)
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        date_ranges = batch.groupBy(*SERIES_KEY).agg(
            F.min(day).alias("earliest"), F.max(day).alias("latest")
        )
        stored_days = (
            table.read(before=batch_id, near=batch)
            .join(date_ranges, SERIES_KEY)
            .filter(is_in_range | has_partial_window)
            .select(*COUNTER_KEY, "counter", (day >= earliest).alias("is_affected"))
        )
        days = batch.select(
            *COUNTER_KEY, "counter", F.lit(True).alias("is_affected")
        ).union(stored_days)
        table.update(
            with_change_ratio(days, SERIES_KEY, lookback_days).filter("is_affected"),
            batch_id,
        )

    return maintain_table(table, drop_null_counters(counters), interval, apply_batch)
