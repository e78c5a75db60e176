"""DuckDB reference SQL for the expected output of the request jobs that use no model."""

from tallywatch.plans.common_sql import STORED_CTE

_SELECTED_CTE = """
windows AS (
    SELECT *, coalesce(window_days, '0') AS days_text,
        if(regexp_full_match(days_text, '[+-]?[0-9]+'), try_cast(days_text AS INT), NULL) AS days
    FROM anomaly_requests
),
checked AS (
    SELECT request_id, activity_id,
        CASE WHEN activity_id IS NULL OR model_type IS NULL THEN 'bad_request'
            WHEN model_type NOT IN ('isolation_tree', 'k_means') THEN 'unknown_model'
            WHEN days BETWEEN requested_at::DATE - DATE '9999-12-31'
                AND requested_at::DATE - DATE '0001-01-01' THEN 'ok'
            ELSE 'bad_request' END AS status,
        CASE WHEN status = 'ok' AND days <> 0 THEN requested_at::DATE - days END AS from_date
    FROM windows
),
selected AS (
    SELECT request_id, stored.* FROM checked JOIN stored USING (activity_id)
    WHERE status = 'ok' AND (from_date IS NULL OR activity_date >= from_date)
)"""

REQUEST_OUTCOMES_SQL = f"""
WITH {STORED_CTE}, {_SELECTED_CTE}
SELECT request_id, status, from_date,
    if(status = 'ok', count(counter), NULL) AS rows_selected,
    if(status = 'ok', count(DISTINCT scenario), NULL) AS series_selected
FROM checked LEFT JOIN selected USING (request_id) GROUP BY request_id, status, from_date
"""

REQUESTED_ROWS_SQL = f"""
WITH {STORED_CTE}, {_SELECTED_CTE}
SELECT activity_id, scenario, activity_date, counter,
    count(*) AS request_count, min(request_id) AS first_request_id
FROM selected GROUP BY ALL
"""
