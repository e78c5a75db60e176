"""DuckDB reference SQL for the expected final state of the streaming jobs that use no model."""

from tallywatch.plans.common_sql import (
    BASELINES_CTE,
    CHANGED_CTE,
    FILLED_CTE,
    INCREMENTS_CTE,
    MEAN_EXPR,
    MOMENTS_EXPR,
    OFFSET_EXPR,
    PASSES_GATE_EXPR,
    RATIOS_CTE,
    SD_EXPR,
    STORED_CTE,
    LATEST_CHANGES_CTE,
)

DAILY_COUNTERS_SQL = f"""
WITH {INCREMENTS_CTE}
SELECT activity_id, scenario, activity_date, added AS counter, increments, late_increments
FROM daily_increments
"""

GATE_ALERTS_SQL = f"""
WITH {STORED_CTE}, {BASELINES_CTE}, {INCREMENTS_CTE},
running AS (
    SELECT activity_id, scenario, activity_date, added + coalesce(stored.counter, 0) AS counter
    FROM daily_increments LEFT JOIN stored USING (activity_id, scenario, activity_date)
)
SELECT running.*, {MEAN_EXPR} AS activity_mean, {SD_EXPR} AS activity_sd,
    if({OFFSET_EXPR} > 0, 'high', 'low') AS direction
FROM running JOIN baselines USING (activity_id) WHERE {PASSES_GATE_EXPR}
"""

SILENCES_SQL = f"""
WITH {INCREMENTS_CTE}
SELECT activity_id, scenario,
    lag(occurred_at) OVER (PARTITION BY activity_id, scenario ORDER BY occurred_at) AS silent_from,
    occurred_at AS resumed_at,
    (epoch_us(resumed_at) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM complete QUALIFY resumed_at > silent_from + INTERVAL 24 HOUR
"""

APPLIED_CHANGES_SQL = f"""
WITH {LATEST_CHANGES_CTE}
SELECT activity_id, scenario, activity_date, if(op = 'save', winners.counter, NULL) AS counter,
    op = 'delete' AS is_deleted, d.activity_id IS NOT NULL AS was_stored,
    change_id AS last_change_id, changed_at
FROM winners LEFT JOIN daily_activities d USING (activity_id, scenario, activity_date)
"""

CHANGED_ACTIVITY_STATS_SQL = f"""
WITH {LATEST_CHANGES_CTE}, {CHANGED_CTE}
SELECT activity_id, n AS stored_rows, {MEAN_EXPR} AS activity_mean, {SD_EXPR} AS activity_sd
FROM (SELECT activity_id, {MOMENTS_EXPR} FROM changed GROUP BY ALL) WHERE n > 0
"""

CHANGE_RATIO_SQL = f"""
WITH {STORED_CTE}, {FILLED_CTE}, {RATIOS_CTE}
SELECT activity_id, scenario, activity_date, counter, trailing_mean, change_ratio
FROM ratios WHERE NOT is_filled
"""
