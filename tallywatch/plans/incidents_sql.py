"""DuckDB reference SQL for the expected output of the incident jobs."""

from tallywatch.plans.common_sql import (
    BASELINES_CTE,
    FILLED_CTE,
    GATED_CTE,
    MOMENTS_EXPR,
    OFFSET_EXPR,
    PASSES_GATE_EXPR,
    RATIOS_CTE,
    STORED_CTE,
)

DEVIATION_EPISODES_SQL = f"""
WITH {STORED_CTE}, {FILLED_CTE}, {BASELINES_CTE}, {GATED_CTE},
runs AS (
    SELECT *, (if(direction = 'high', -1, 1) * counter::BIGINT, activity_date) AS mildness,
        activity_date - row_number() OVER (
            PARTITION BY activity_id, scenario, direction ORDER BY activity_date)::INT AS run
    FROM gated WHERE direction IS NOT NULL
)
SELECT activity_id, scenario, min(activity_date) AS start_date, max(activity_date) AS end_date,
    direction, count(*) AS run_days, first(counter ORDER BY mildness) AS peak_counter,
    first(activity_date ORDER BY mildness) AS peak_date,
    sum({OFFSET_EXPR})::DOUBLE / min(n) AS total_excess
FROM runs GROUP BY activity_id, scenario, direction, run
"""

OUTAGE_RUNS_SQL = f"""
WITH {STORED_CTE}, {FILLED_CTE}, {RATIOS_CTE},
runs AS (
    SELECT *, activity_date - row_number() OVER (
        PARTITION BY activity_id, scenario ORDER BY activity_date)::INT AS run
    FROM ratios WHERE counter = 0
)
SELECT activity_id, scenario, min(activity_date) AS start_date, max(activity_date) AS end_date,
    count(*) AS run_days, count(*) FILTER (is_filled) AS missing_days,
    arg_min(trailing_mean, activity_date) AS baseline, baseline * run_days AS estimated_loss
FROM runs GROUP BY activity_id, scenario, run
"""

SILENT_SERIES_SQL = f"""
WITH {STORED_CTE},
used AS (
    SELECT *, activity_date - 1 - lag(activity_date) OVER (
        PARTITION BY activity_id, scenario ORDER BY activity_date) AS gap
    FROM stored WHERE activity_date <= DATE '2024-06-30'
),
series AS (
    SELECT activity_id, scenario, max(activity_date) AS last_date,
        arg_max(counter, activity_date) AS last_counter,
        (DATE '2024-06-30' - max(activity_date))::INT AS silent_days,
        coalesce(max(gap), 0)::INT AS longest_gap
    FROM used GROUP BY ALL
)
SELECT *, max(last_date) OVER (PARTITION BY activity_id) > last_date AS activity_alive
FROM series QUALIFY silent_days > longest_gap
"""

INCIDENT_DAYS_SQL = f"""
WITH {STORED_CTE}, {FILLED_CTE}, {BASELINES_CTE}, {GATED_CTE}
SELECT activity_date, count(*) AS series_covered,
    count(*) FILTER (direction = 'high') AS high_series,
    count(*) FILTER (direction = 'low') AS low_series,
    count(DISTINCT activity_id) FILTER (direction IS NOT NULL) AS activities_hit,
    count(direction) / count(*) AS hit_share
FROM gated GROUP BY activity_date HAVING count(direction) > 0
"""

TOP_SPIKES_SQL = f"""
WITH {STORED_CTE}, {FILLED_CTE}, {RATIOS_CTE}
SELECT activity_id,
    row_number() OVER (PARTITION BY activity_id
        ORDER BY (counter::HUGEINT * trailing_days << 80) // trailing_sum DESC,
            activity_date, scenario)::INT AS spike_rank,
    scenario, activity_date, counter, trailing_mean, change_ratio
FROM ratios WHERE trailing_mean > 0 AND counter > trailing_mean QUALIFY spike_rank <= 10
"""

SCENARIO_CONTRIBUTIONS_SQL = f"""
WITH {STORED_CTE},
totals AS (SELECT activity_id, activity_date, sum(counter) AS counter FROM stored GROUP BY ALL),
unusual AS (
    SELECT activity_id, activity_date, counter::BIGINT AS day_total, n, {OFFSET_EXPR} AS day_offset
    FROM totals JOIN (SELECT activity_id, {MOMENTS_EXPR} FROM totals GROUP BY ALL) USING (activity_id)
    WHERE {PASSES_GATE_EXPR}
),
pairs AS (
    SELECT * REPLACE (coalesce(counter, 0) AS counter)
    FROM unusual
    JOIN (SELECT activity_id, scenario, sum(counter) AS total FROM stored GROUP BY ALL)
        USING (activity_id)
    LEFT JOIN stored USING (activity_id, scenario, activity_date)
)
SELECT activity_id, activity_date,
    row_number() OVER (PARTITION BY activity_id, activity_date
        ORDER BY sign(day_offset) * {OFFSET_EXPR} DESC, scenario)::INT AS scenario_rank,
    scenario, day_total, counter, {OFFSET_EXPR} / n AS excess, {OFFSET_EXPR} / day_offset AS excess_share
FROM pairs QUALIFY scenario_rank <= 3
"""
