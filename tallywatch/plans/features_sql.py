"""DuckDB reference queries for the feature jobs."""

from tallywatch.plans.common_sql import FILLED_CTE, RATIOS_CTE, STORED_CTE

_FIELDS_CTE = """
fields AS (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS field_no,
        unnest(['day_of_week', 'day_of_month', 'month_of_year', 'quarter_of_year',
            'calendar_year']) AS feature,
        unnest([isodow(activity_date), day(activity_date), month(activity_date),
            quarter(activity_date), year(activity_date)])::INT AS feature_value
    FROM stored
)"""

_CODES_CTE = """
levels AS (
    SELECT activity_id, scenario, feature, feature_value, count(*) AS frequency,
        (row_number() OVER (field ORDER BY count(*) DESC, feature_value::VARCHAR) - 1)::INT
            AS category_index,
        count(*) OVER field - 1 AS width
    FROM fields GROUP BY activity_id, scenario, feature, feature_value
    WINDOW field AS (PARTITION BY activity_id, scenario, feature)
),
codes AS (SELECT *, [(i = category_index)::DOUBLE FOR i IN range(width)] AS one_hot FROM levels)"""

SERIES_PROFILE_SQL = f"""
WITH {STORED_CTE}, {FILLED_CTE}
SELECT activity_id, scenario, count(*) FILTER (NOT is_filled) AS stored_days,
    min(activity_date) AS first_date, max(activity_date) AS last_date, count(*) AS span_days,
    count(*) FILTER (is_filled) AS missing_days, min(counter) AS counter_min,
    max(counter) AS counter_max, sum(counter)::BIGINT AS counter_total
FROM filled GROUP BY ALL
"""

MISSING_DATES_SQL = f"""
WITH {STORED_CTE}, {FILLED_CTE}
SELECT activity_id, scenario, activity_date, d.activity_id IS NOT NULL AS has_null_row
FROM filled LEFT JOIN daily_activities d USING (activity_id, scenario, activity_date)
WHERE is_filled
"""

FILL_GAPS_SQL = f"""
WITH {STORED_CTE}, {FILLED_CTE}
SELECT *,
    row_number() OVER (PARTITION BY activity_id, scenario ORDER BY activity_date)::INT AS day_no
FROM filled
"""

FOREST_FEATURES_SQL = f"""
WITH {STORED_CTE}, {FILLED_CTE}, {RATIOS_CTE}
SELECT activity_id, scenario, activity_date, counter, is_filled, trailing_mean, change_ratio,
    coalesce((counter::DOUBLE - min(counter) OVER s)
        / nullif(max(counter::DOUBLE) OVER s - min(counter) OVER s, 0), 0) AS scaled_counter,
    coalesce((change_ratio - min(change_ratio) OVER s)
        / nullif(max(change_ratio) OVER s - min(change_ratio) OVER s, 0), 0) AS scaled_ratio
FROM ratios WINDOW s AS (PARTITION BY activity_id, scenario)
"""

CALENDAR_FEATURES_SQL = """
SELECT *, epoch(activity_date)::BIGINT AS date_epoch, isodow(activity_date)::INT AS day_of_week,
    day(activity_date)::INT AS day_of_month, month(activity_date)::INT AS month_of_year,
    quarter(activity_date)::INT AS quarter_of_year, year(activity_date)::INT AS calendar_year
FROM daily_activities
"""

SELECT_FEATURES_SQL = f"""
WITH {STORED_CTE}, {_FIELDS_CTE}
SELECT activity_id, scenario, feature, count(DISTINCT feature_value) AS distinct_values,
    count(DISTINCT feature_value) > 1 AS is_selected
FROM fields GROUP BY ALL
"""

ENCODE_CATEGORIES_SQL = f"""
WITH {STORED_CTE}, {_FIELDS_CTE}, {_CODES_CTE}
SELECT * EXCLUDE (width) FROM codes WHERE width > 0
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {STORED_CTE}, {_FIELDS_CTE}, {_CODES_CTE}
SELECT activity_id, scenario, activity_date,
    [counter::DOUBLE] || flatten(list(one_hot ORDER BY field_no)) AS features,
    (1 + sum(width))::INT AS feature_count
FROM fields JOIN codes USING (activity_id, scenario, feature, feature_value)
GROUP BY activity_id, scenario, activity_date, counter
"""

CALENDAR_SILHOUETTE_SQL = f"""
WITH {STORED_CTE}, {_FIELDS_CTE},
summaries AS (
    SELECT activity_id, scenario, feature, feature_value AS other, count(*) AS n,
        sum(counter) AS total, sum(counter::HUGEINT * counter) AS squares
    FROM fields GROUP BY ALL
),
distances AS (
    SELECT *, (squares - 2 * total * counter + n::HUGEINT * counter * counter)::DOUBLE AS summed
    FROM fields JOIN summaries USING (activity_id, scenario, feature)
),
days AS (
    SELECT activity_id, scenario, feature, activity_date, count(*) AS group_count,
        min(summed / nullif(n - 1, 0)) FILTER (other = feature_value) AS a,
        min(summed / n) FILTER (other <> feature_value) AS b
    FROM distances GROUP BY ALL
)
SELECT activity_id, scenario, feature, group_count,
    CASE WHEN group_count > 1
        THEN round(avg(if(a <> b, (b - a) / greatest(a, b), 0)), 9) END AS silhouette
FROM days GROUP BY activity_id, scenario, feature, group_count
"""
