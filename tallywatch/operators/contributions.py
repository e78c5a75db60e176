"""Attribute an activity's outlier daily totals to the top contributing scenarios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions import moments
from tallywatch.operators.gate import GATE_WIDTH, find_group_outliers
from tallywatch.operators.listing import with_row_number
from tallywatch.operators.series import compute_daily_totals, drop_null_counters
from tallywatch.schemas import ACTIVITY_KEY, SERIES_KEY
from tallywatch.sources.scratch import materialize

ACTIVITY_DAY_KEY = [*ACTIVITY_KEY, "activity_date"]


def scenario_contributions(
    counters: DataFrame, limit: int = 3, width: int = GATE_WIDTH
) -> DataFrame:
    """Return the top ``limit`` scenarios by deviation from their daily mean, per outlier day.

    A scenario with no row on that day counts as 0, without cross joining days and scenarios.
    The relative rank of absent scenarios depends only on their totals. In that ordering, the top
    absent scenarios are within ``limit`` positions of either the start or a scenario that is
    present, so the candidate set grows only with the number of rows on outlier days.
    """
    non_null_counters = drop_null_counters(counters)
    side = F.col("side")
    outlier_days = materialize(
        _find_outlier_days(non_null_counters, width), "unusual-days"
    )
    series_totals = non_null_counters.groupBy(*SERIES_KEY).agg(
        F.sum("counter").alias("series_total")
    )
    ranked_series, _ = with_row_number(
        series_totals.withColumn("side", F.explode(F.lit([1, -1]))),
        [*ACTIVITY_KEY, side, side * F.col("series_total"), "scenario"],
    )

    present_scenarios = non_null_counters.join(outlier_days, ACTIVITY_DAY_KEY).join(
        ranked_series, [*SERIES_KEY, "side"]
    )
    start_offsets = ranked_series.groupBy(*ACTIVITY_KEY, "side").agg(
        (F.min("position") - 1).alias("position")
    )
    anchor_positions = present_scenarios.unionByName(
        outlier_days.join(start_offsets, [*ACTIVITY_KEY, "side"]),
        allowMissingColumns=True,
    )
    candidates = (
        anchor_positions.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(limit)))
        )
        .groupBy(
            *outlier_days.columns, (F.col("position") + F.col("step")).alias("position")
        )
        .agg(F.max(F.when(F.col("step") == 0, F.col("counter"))).alias("counter"))
        .fillna({"counter": 0})
        .join(ranked_series, [*ACTIVITY_KEY, "side", "position"])
    )

    scaled_excess = F.col("counter") * F.col("stored_dates") - F.col("series_total")
    excess = scaled_excess / F.col("stored_dates")
    rank_window = Window.partitionBy(*ACTIVITY_DAY_KEY).orderBy(
        F.desc(side * scaled_excess), "scenario"
    )
    return (
        candidates.withColumn("scenario_rank", F.row_number().over(rank_window))
        .filter(F.col("scenario_rank") <= limit)
        .select(
            *ACTIVITY_DAY_KEY,
            "scenario_rank",
            "scenario",
            "day_total",
            "counter",
            excess.alias("excess"),
            (excess / F.col("day_excess") + 0.0).alias("excess_share"),
        )
    )


def _find_outlier_days(counters: DataFrame, width: int) -> DataFrame:
    day_total = F.col("counter")
    return find_group_outliers(
        compute_daily_totals(counters), ACTIVITY_KEY, width
    ).select(
        *ACTIVITY_DAY_KEY,
        F.when(day_total > F.col("gate.high"), 1).otherwise(-1).alias("side"),
        day_total.alias("day_total"),
        F.col("gate.n").alias("stored_dates"),
        moments.deviation_from_mean(F.col("gate"), day_total).alias("day_excess"),
    )
