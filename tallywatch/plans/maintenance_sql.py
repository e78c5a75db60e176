"""DuckDB reference SQL for the expected output of the maintenance jobs."""

from tallywatch.plans.common_sql import CHANGED_CTE, INCREMENTS_CTE, LATEST_CHANGES_CTE

UPSERT_ACTIVITIES_SQL = """
WITH saves AS (
    SELECT * FROM activity_changes
    WHERE op = 'save' AND activity_id IS NOT NULL AND scenario IS NOT NULL
        AND activity_date IS NOT NULL AND counter IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY activity_id, scenario, activity_date
        ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT activity_id, scenario, activity_date, coalesce(saves.counter, d.counter) AS counter,
    CASE WHEN d.activity_id IS NULL THEN 'inserted'
        WHEN saves.counter IS NULL OR saves.counter = d.counter THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM daily_activities d FULL JOIN saves USING (activity_id, scenario, activity_date)
"""

DELETE_ACTIVITIES_SQL = """
SELECT * FROM daily_activities
ANTI JOIN (SELECT * FROM activity_changes WHERE op = 'delete')
    USING (activity_id, scenario, activity_date)
"""

APPLY_ACTIVITY_CHANGES_SQL = (
    f"WITH {LATEST_CHANGES_CTE}, {CHANGED_CTE} SELECT * FROM changed"
)

ROLLUP_INCREMENTS_SQL = f"""
WITH {INCREMENTS_CTE}
SELECT activity_id, scenario, activity_date, increments, added,
    d.counter AS previous_counter, coalesce(d.counter, 0) + added AS counter
FROM daily_increments LEFT JOIN daily_activities d USING (activity_id, scenario, activity_date)
"""

LOOKUP_ACTIVITIES_SQL = """
SELECT activity_lookups.*, d.activity_id IS NOT NULL AS is_found, counter
FROM activity_lookups LEFT JOIN daily_activities d USING (activity_id, scenario, activity_date)
"""

PAGE_ACTIVITIES_SQL = """
SELECT *, (row_number() OVER listing - 1) // 20 AS page_no,
    ((row_number() OVER listing - 1) % 20)::INT AS page_position,
    count(*) OVER () AS total_rows, (count(*) OVER () + 19) // 20 AS total_pages
FROM daily_activities
WINDOW listing AS (ORDER BY counter DESC NULLS LAST, activity_id, scenario, activity_date)
"""
