"""Input table schemas and key columns.

An *activity* is something counted and a *scenario* is one of its variants. A *series* is one
scenario of one activity. A series has at most one counter per day, so its size is bounded by the
date range. An activity can have any number of scenarios, so data may be heavily skewed by activity.
"""

ACTIVITY_KEY = ["activity_id"]
SERIES_KEY = [*ACTIVITY_KEY, "scenario"]
COUNTER_KEY = [*SERIES_KEY, "activity_date"]

SERIES_SCHEMA = "activity_id bigint, scenario string"
KEY_SCHEMA = f"{SERIES_SCHEMA}, activity_date date"
COUNTER_SCHEMA = f"{KEY_SCHEMA}, counter int"
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, model_type string, activity_id bigint, "
    "window_days string"
)

TABLE_SCHEMAS = {
    "daily_activities": COUNTER_SCHEMA,
    "anomaly_requests": REQUEST_SCHEMA,
    "live_requests": REQUEST_SCHEMA,
    "activity_staging": (
        "staging_id bigint, file_name string, activity_text string, scenario string, "
        "date_text string, counter_text string"
    ),
    "activity_payloads": "payload_id bigint, received_at timestamp_ntz, body string",
    "activity_changes": f"change_id bigint, changed_at timestamp_ntz, op string, {COUNTER_SCHEMA}",
    "activity_lookups": f"lookup_id bigint, {KEY_SCHEMA}",
    "counter_increments": (
        f"increment_id bigint, {SERIES_SCHEMA}, occurred_at timestamp_ntz, "
        "received_at timestamp_ntz, amount int"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}
