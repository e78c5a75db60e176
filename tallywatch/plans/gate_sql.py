"""DuckDB reference queries for the gate jobs."""

from tallywatch.plans.common_sql import (
    BASELINES_CTE,
    CHANGED_CTE,
    FILLED_CTE,
    GATED_CTE,
    MEAN_EXPR,
    MOMENTS_EXPR,
    OFFSET_EXPR,
    PASSES_GATE_EXPR,
    SD_EXPR,
    STORED_CTE,
    LATEST_CHANGES_CTE,
)

ACTIVITY_STATS_SQL = f"""
WITH {STORED_CTE}
SELECT activity_id, n AS stored_rows, series_count, {MEAN_EXPR} AS activity_mean, {SD_EXPR} AS activity_sd
FROM (
    SELECT activity_id, count(DISTINCT scenario) AS series_count, {MOMENTS_EXPR} FROM stored GROUP BY ALL
)
"""

CLIPPED_ACTIVITY_STATS_SQL = f"""
WITH RECURSIVE {STORED_CTE},
passes AS (
    SELECT activity_id, 0 AS rounds, count(*) AS stored_rows, {MOMENTS_EXPR},
        min(counter) AS kept_min, max(counter) AS kept_max
    FROM stored GROUP BY activity_id
    UNION ALL
    SELECT activity_id, min(rounds) + 1, min(stored_rows), {MOMENTS_EXPR}, min(counter), max(counter)
    FROM passes JOIN stored USING (activity_id)
    WHERE counter BETWEEN kept_min AND kept_max AND NOT {PASSES_GATE_EXPR}
    GROUP BY activity_id HAVING count(*) < min(passes.n)
)
SELECT activity_id, rounds, n AS kept_rows, stored_rows - n AS removed_rows,
    {MEAN_EXPR} AS clipped_mean, {SD_EXPR} AS clipped_sd, kept_min, kept_max
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY activity_id)
"""

MAGNITUDE_GATE_SQL = f"""
WITH {STORED_CTE}, {FILLED_CTE}, {BASELINES_CTE}, {GATED_CTE}
SELECT activity_id, scenario, activity_date, counter, is_filled,
    {MEAN_EXPR} AS activity_mean, {SD_EXPR} AS activity_sd, direction
FROM gated WHERE direction IS NOT NULL
"""

MASKED_OUTLIERS_SQL = f"""
WITH {STORED_CTE}, {BASELINES_CTE},
own AS (SELECT activity_id, scenario, {MOMENTS_EXPR} FROM stored GROUP BY ALL),
extreme AS (
    SELECT stored.*, {OFFSET_EXPR} / sqrt(spread) AS series_z
    FROM stored JOIN own USING (activity_id, scenario) WHERE {PASSES_GATE_EXPR}
)
SELECT extreme.*, {OFFSET_EXPR} / sqrt(spread) AS activity_z
FROM extreme JOIN baselines USING (activity_id) WHERE NOT {PASSES_GATE_EXPR}
"""

WEEKDAY_OUTLIERS_SQL = f"""
WITH {STORED_CTE},
days AS (SELECT *, isodow(activity_date)::INT AS day_of_week FROM stored),
weekdays AS (SELECT activity_id, scenario, day_of_week, {MOMENTS_EXPR} FROM days GROUP BY ALL)
SELECT days.*, n AS weekday_rows, {MEAN_EXPR} AS weekday_mean, {SD_EXPR} AS weekday_sd
FROM days JOIN weekdays USING (activity_id, scenario, day_of_week) WHERE {PASSES_GATE_EXPR}
"""

GATE_BACKTEST_SQL = f"""
WITH {STORED_CTE}, {BASELINES_CTE},
windows AS (
    SELECT activity_id, ends.activity_date, {MOMENTS_EXPR}
    FROM (SELECT DISTINCT activity_id, activity_date FROM stored) ends
    JOIN stored USING (activity_id)
    WHERE stored.activity_date BETWEEN ends.activity_date - 30 AND ends.activity_date
    GROUP BY ALL
),
noticed AS (
    SELECT stored.*, n AS window_rows, {MEAN_EXPR} AS window_mean, {SD_EXPR} AS window_sd
    FROM stored JOIN windows USING (activity_id, activity_date) WHERE {PASSES_GATE_EXPR}
)
SELECT noticed.*, {PASSES_GATE_EXPR} AS passes_overall FROM noticed JOIN baselines USING (activity_id)
"""

GATE_SENSITIVITY_SQL = f"""
WITH {STORED_CTE},
selections AS (
    SELECT activity_id, window_days,
        CASE WHEN window_days = 0 OR activity_date >= DATE '2024-06-30' - window_days
            THEN counter END AS counter
    FROM (SELECT *, unnest([0, 7, 30, 90, 365]) AS window_days FROM stored)
),
baselines AS (
    SELECT activity_id, window_days, {MOMENTS_EXPR}, unnest([2, 3, 4]) AS multiplier
    FROM selections GROUP BY activity_id, window_days
),
sides AS (
    SELECT *, if({OFFSET_EXPR} * {OFFSET_EXPR} > multiplier * multiplier * spread, sign({OFFSET_EXPR}), 0) AS side
    FROM selections JOIN baselines USING (activity_id, window_days)
)
SELECT activity_id, window_days, multiplier, count(counter) AS rows_selected,
    count(*) FILTER (side > 0) AS high_rows, count(*) FILTER (side < 0) AS low_rows
FROM sides GROUP BY ALL
"""

RESTATED_GATE_VERDICTS_SQL = f"""
WITH {LATEST_CHANGES_CTE}, {CHANGED_CTE},
states AS (
    SELECT 'old' AS state, * FROM daily_activities
    UNION ALL SELECT 'new', * EXCLUDE (last_change_id) FROM changed
),
baselines AS (SELECT state, activity_id, {MOMENTS_EXPR} FROM states GROUP BY ALL)
SELECT activity_id, scenario, activity_date,
    min(counter) FILTER (state = 'old') AS old_counter,
    min(counter) FILTER (state = 'new') AS new_counter,
    min(if(state = 'new', 'raised', 'cleared')) FILTER ({PASSES_GATE_EXPR}) AS verdict
FROM states JOIN baselines USING (state, activity_id)
GROUP BY ALL HAVING count(*) FILTER ({PASSES_GATE_EXPR}) = 1
"""
