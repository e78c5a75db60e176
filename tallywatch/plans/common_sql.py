"""Building blocks of the DuckDB statements in the ``*_sql`` modules.

Those statements say in the plainest way what a job returns, and the tests compare the two. Gates
are decided in 128-bit integers: with ``offset = n * counter - total``, a counter is more than
``k`` deviations from the mean exactly when ``offset**2 > k**2 * (n * squares - total**2)``.
"""

STORED_CTE = "stored AS (SELECT * FROM daily_activities WHERE counter IS NOT NULL)"

MOMENTS_EXPR = """count(counter) AS n, sum(counter) AS total,
    count(counter) * sum(counter::HUGEINT * counter) - sum(counter) * sum(counter) AS spread"""
OFFSET_EXPR = "(n::HUGEINT * counter - total)"
PASSES_GATE_EXPR = f"({OFFSET_EXPR} * {OFFSET_EXPR} > 4 * spread)"
MEAN_EXPR = "total::DOUBLE / n"
SD_EXPR = "sqrt(spread::DOUBLE) / n"

BASELINES_CTE = (
    f"baselines AS (SELECT activity_id, {MOMENTS_EXPR} FROM stored GROUP BY ALL)"
)

FILLED_CTE = """
spine AS (
    SELECT activity_id, scenario,
        unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE
            AS activity_date
    FROM stored GROUP BY activity_id, scenario
),
filled AS (
    SELECT activity_id, scenario, activity_date,
        coalesce(stored.counter, 0) AS counter, stored.counter IS NULL AS is_filled
    FROM spine LEFT JOIN stored USING (activity_id, scenario, activity_date)
)"""

RATIOS_CTE = """
ratios AS (
    SELECT *, coalesce(trailing_sum::DOUBLE / nullif(trailing_days, 0), 0) AS trailing_mean,
        coalesce(counter / nullif(trailing_mean, 0), 0) AS change_ratio
    FROM (
        SELECT *, sum(counter) OVER week AS trailing_sum, count(*) OVER week AS trailing_days
        FROM filled
        WINDOW week AS (PARTITION BY activity_id, scenario ORDER BY activity_date
            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    )
)"""

GATED_CTE = f"""
gated AS (
    SELECT *, CASE WHEN {PASSES_GATE_EXPR} THEN if({OFFSET_EXPR} > 0, 'high', 'low') END AS direction
    FROM filled JOIN baselines USING (activity_id)
)"""

LATEST_CHANGES_CTE = """
winners AS (
    SELECT * FROM activity_changes
    WHERE activity_id IS NOT NULL AND scenario IS NOT NULL AND activity_date IS NOT NULL
        AND (op = 'delete' OR op = 'save' AND counter IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY activity_id, scenario, activity_date
        ORDER BY changed_at DESC, change_id DESC) = 1
)"""

CHANGED_CTE = """
changed AS (
    SELECT activity_id, scenario, activity_date, counter, NULL::BIGINT AS last_change_id
    FROM daily_activities ANTI JOIN winners USING (activity_id, scenario, activity_date)
    UNION ALL
    SELECT activity_id, scenario, activity_date, counter, change_id FROM winners WHERE op = 'save'
)"""

INCREMENTS_CTE = """
complete AS (
    SELECT DISTINCT * FROM counter_increments
    WHERE activity_id IS NOT NULL AND scenario IS NOT NULL
        AND occurred_at IS NOT NULL AND amount IS NOT NULL
),
daily_increments AS (
    SELECT activity_id, scenario, occurred_at::DATE AS activity_date,
        count(*) AS increments, sum(amount)::BIGINT AS added,
        count(*) FILTER (received_at::DATE > occurred_at::DATE) AS late_increments
    FROM complete GROUP BY ALL
)"""
