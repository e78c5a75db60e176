"""Condense unusual days into what people act on: episodes, outages, incidents and top spikes.

Gaps are handled as spans rather than day by day wherever the result allows it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallywatch.functions import moments
from tallywatch.functions.dates import days_between_inclusive
from tallywatch.operators.features import with_change_ratio
from tallywatch.operators.gate import (
    GATE_WIDTH,
    repartition_by_shard,
    find_deviating_spans,
    magnitude_gate,
)
from tallywatch.operators.series import (
    build_day_spans,
    date_ordered_window,
    drop_null_counters,
)
from tallywatch.operators.sharding import SHARD, sharded_join
from tallywatch.schemas import ACTIVITY_KEY, SERIES_KEY
from tallywatch.sources.scratch import materialize


def deviation_episodes(counters: DataFrame, width: int = GATE_WIDTH) -> DataFrame:
    """Runs of consecutive days on the same side of the gate, with their peak and total excess."""
    counter = F.col("counter").cast("bigint")
    mildness = F.when(F.col("direction") == "high", -counter).otherwise(counter)
    episodes = _group_consecutive_spans(
        find_deviating_spans(counters, width), [*SERIES_KEY, SHARD, "direction"]
    ).agg(
        F.min("activity_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("span_days").alias("run_days"),
        F.min(F.struct(mildness, "activity_date", "counter")).alias("peak"),
        F.sum("counter").alias("run_total"),
        F.first("gate").alias("gate"),
    )
    return episodes.select(
        *SERIES_KEY,
        "start_date",
        "end_date",
        "direction",
        "run_days",
        F.col("peak.counter").alias("peak_counter"),
        F.col("peak.activity_date").alias("peak_date"),
        moments.deviation_from_mean(
            F.col("gate"), F.col("run_total"), F.col("run_days")
        ).alias("total_excess"),
    )


def outage_runs(counters: DataFrame) -> DataFrame:
    """Runs of days without hits, each with the loss that the week before it suggests."""
    idle = with_change_ratio(build_day_spans(counters)).filter(F.col("counter") == 0)
    outages = _group_consecutive_spans(idle, SERIES_KEY).agg(
        F.min("activity_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum("span_days").alias("run_days"),
        F.sum(F.col("span_days") * F.col("is_filled").cast("int")).alias(
            "missing_days"
        ),
        F.min_by("trailing_mean", "activity_date").alias("baseline"),
    )
    return outages.drop("run").withColumn(
        "estimated_loss", F.col("baseline") * F.col("run_days")
    )


def silent_series(counters: DataFrame, today: date) -> DataFrame:
    """Series silent for longer than ever before, and whether their activity still reports."""
    gap = (
        F.datediff("activity_date", F.lag("activity_date").over(date_ordered_window()))
        - 1
    )
    histories = (
        drop_null_counters(counters)
        .filter(F.col("activity_date") <= today)
        .withColumn("gap", gap)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("activity_date").alias("last_date"),
            F.max_by("counter", "activity_date").alias("last_counter"),
            F.datediff(F.lit(today), F.max("activity_date")).alias("silent_days"),
            F.zeroifnull(F.max("gap")).alias("longest_gap"),
        )
    )
    series = materialize(histories, "series-histories")
    activities = series.groupBy(*ACTIVITY_KEY).agg(F.max("last_date").alias("latest"))
    silent = series.filter(F.col("silent_days") > F.col("longest_gap"))
    return sharded_join(silent, activities, ACTIVITY_KEY, by="scenario").select(
        *series.columns, (F.col("latest") > F.col("last_date")).alias("activity_alive")
    )


def incident_days(counters: DataFrame, width: int = GATE_WIDTH) -> DataFrame:
    """Per date, how many of the series that cover it lie above and below their gate."""
    hits = (
        magnitude_gate(counters, width)
        .groupBy("activity_date")
        .agg(
            F.count_if(F.col("direction") == "high").alias("high_series"),
            F.count_if(F.col("direction") == "low").alias("low_series"),
            F.count_distinct("activity_id").alias("activities_hit"),
        )
    )
    measures = ["step", "high_series", "low_series", "activities_hit"]
    dates = (
        hits.unionByName(_compute_coverage_deltas(counters), allowMissingColumns=True)
        .groupBy("activity_date")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    year_to_date = Window.partitionBy(F.year("activity_date")).orderBy("activity_date")
    share = F.try_divide(F.col("high_series") + F.col("low_series"), "series_covered")
    return (
        dates.withColumn("series_covered", F.sum("step").over(year_to_date))
        .dropna(subset="activities_hit")
        .select(
            "activity_date", "series_covered", *measures[1:], share.alias("hit_share")
        )
    )


def top_spikes(counters: DataFrame, limit: int = 10) -> DataFrame:
    """Each activity's sharpest rises against the preceding week.

    Every task keeps only its own best rows per activity, so a hot one shuffles little.
    """
    scaled_counter = F.col("counter").cast("bigint") * F.col("trailing_days")
    rises = with_change_ratio(drop_null_counters(counters)).filter(
        (F.col("trailing_sum") > 0) & (scaled_counter > F.col("trailing_sum"))
    )
    # The quotient has 22 decimals, which tells any two fractions of weekly sums apart.
    exact_ratio = F.try_divide(
        scaled_counter.cast("decimal(21,10)"),
        F.col("trailing_sum").cast("decimal(11,0)"),
    )
    order = [exact_ratio.desc(), "activity_date", "scenario"]
    sharpest = Window.partitionBy(*ACTIVITY_KEY).orderBy(*order)
    day = ["scenario", "activity_date", "counter"]
    return (
        rises.withColumn("spike_rank", F.row_number().over(sharpest))
        .filter(F.col("spike_rank") <= limit)
        .select(*ACTIVITY_KEY, "spike_rank", *day, "trailing_mean", "change_ratio")
    )


def _group_consecutive_spans(spans: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group adjoining spans: the days left out before a span change only where a run ends."""
    spans = spans.withColumn(
        "span_days", days_between_inclusive("activity_date", "end_date")
    )
    days_left_out = F.unix_date("end_date") - F.sum("span_days").over(
        date_ordered_window(keys)
    )
    return spans.withColumn("run", days_left_out).groupBy(*keys, "run")


def _compute_coverage_deltas(counters: DataFrame) -> DataFrame:
    """+1 where a series starts and -1 after it ends; summed up, they count the running series.

    A series starts anew on every New Year's Day that it covers, so each year sums up by itself.
    """

    def step(day: Column, change: Column) -> Column:
        return F.struct(day.alias("activity_date"), change.alias("step"))

    def start(year: Column) -> Column:
        return step(
            F.greatest("first", F.make_date(year, F.lit(1), F.lit(1))), F.lit(1)
        )

    starts = F.transform(F.sequence(F.year("first"), F.year("last")), start)
    after_end = F.date_add("last", 1)
    end = step(after_end, F.when(F.dayofyear(after_end) == 1, 0).otherwise(-1))
    # These bounds use the same rows and columns as the gate, and so share its shuffle.
    counted_date = F.when(F.isnotnull("counter"), F.col("activity_date"))
    series = repartition_by_shard(drop_null_counters(counters)).groupBy(
        *SERIES_KEY, SHARD
    )
    bounds = series.agg(
        F.min(counted_date).alias("first"), F.max(counted_date).alias("last")
    )
    return bounds.select(F.inline(F.array_append(starts, end)))
