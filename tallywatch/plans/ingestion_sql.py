"""DuckDB reference SQL for the expected output of the ingestion jobs."""

_INTEGER_PATTERN = "'[+-]?[0-9]+'"
_DATE_PATTERN = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"

_VALIDATED_CTE = f"""
trimmed AS (
    SELECT staging_id, file_name, scenario AS scenario_text,
        trim(activity_text, ' ') AS id_text, trim(date_text, ' ') AS day_text,
        trim(counter_text, ' ') AS count_text
    FROM activity_staging
),
checked AS (
    SELECT staging_id, file_name,
        if(regexp_full_match(id_text, {_INTEGER_PATTERN}), try_cast(id_text AS BIGINT), NULL)
            AS activity_id,
        if(length(scenario_text) <= 255, scenario_text, NULL) AS scenario,
        if(regexp_full_match(day_text, {_DATE_PATTERN}) AND day_text >= '0001',
            try_cast(day_text AS DATE), NULL) AS activity_date,
        if(regexp_full_match(count_text, {_INTEGER_PATTERN}), try_cast(count_text AS INT), NULL) AS counter,
        CASE WHEN activity_id IS NULL THEN 'bad_activity' WHEN scenario IS NULL THEN 'bad_scenario'
            WHEN activity_date IS NULL THEN 'bad_date' WHEN counter IS NULL THEN 'bad_counter'
            END AS problem
    FROM trimmed
)"""

SNAPSHOT_ACTIVITIES_SQL = """
SELECT *, strftime(activity_date, '%Y-%m') AS month_folder FROM daily_activities
"""

CONFORM_ACTIVITIES_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT activity_id, scenario, activity_date, arg_max(counter, staging_id) AS counter,
    max(staging_id) AS staging_id, count(*) AS source_rows,
    count(DISTINCT counter) > 1 AS has_conflict
FROM checked WHERE problem IS NULL GROUP BY ALL
"""

STAGING_REJECTS_SQL = f"""
WITH {_VALIDATED_CTE}
SELECT staging_id, file_name, problem AS reason, NULL::BIGINT AS kept_staging_id
FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT staging_id, file_name, 'duplicate_key',
    max(staging_id) OVER (PARTITION BY activity_id, scenario, activity_date) AS kept
FROM checked WHERE problem IS NULL QUALIFY staging_id < kept
"""

INGEST_JSON_SAVES_SQL = f"""
WITH documents AS (
    SELECT DISTINCT payload_id, if(json_valid(body), body, NULL)::JSON AS document
    FROM activity_payloads
),
members AS (
    SELECT *, document ->> '$.id.activityId' AS id_text, document ->> '$.id.date' AS day_text,
        if(json_type(document, '$.id.scenario') = 'VARCHAR', document ->> '$.id.scenario', NULL)
            AS name,
        coalesce(document ->> '$.counter', '0') AS count_text
    FROM documents
),
typed AS (
    SELECT *, if(regexp_full_match(id_text, {_INTEGER_PATTERN}), try_cast(id_text AS BIGINT), NULL) AS id,
        if(regexp_full_match(day_text, {_DATE_PATTERN}) AND day_text >= '0001',
            try_cast(day_text AS DATE), NULL) AS dated,
        if(regexp_full_match(count_text, {_INTEGER_PATTERN}), try_cast(count_text AS INT), NULL) AS hits,
        CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN id IS NULL OR dated IS NULL OR name IS NULL OR length(name) > 255 THEN 'bad_key'
            WHEN hits IS NULL THEN 'bad_counter' ELSE 'ok' END AS status
    FROM members
)
SELECT payload_id, status, if(status = 'ok', id, NULL) AS activity_id,
    if(status = 'ok', name, NULL) AS scenario, if(status = 'ok', dated, NULL) AS activity_date,
    if(status = 'ok', hits, NULL) AS counter
FROM typed
"""
