"""Tests that an incremental refresh matches a full recompute without sorting unchanged series."""

from datetime import datetime

from tallywatch import forest_anomalies
from tallywatch.operators.changes import apply_changes
from tallywatch.operators.forest_refresh import refresh_forest_anomalies
from tallywatch.sources.scratch import materialize
from tests.support.building import day, create_table_df
from tests.support.comparing import get_physical_plan

CHANGE_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, op string, "
    "activity_id bigint, scenario string, activity_date date, counter int"
)


def test_refresh_drops_stale_rows_without_anti_join_or_sort_merge_join(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(1, name, day(n), n * n % 17) for name in "ab" for n in range(0, 40, 2)]
    rows += [(1, "emptied", day(0), 9000), (2, "a", day(0), 4), (3, "b", day(0), 4)]
    edits = [
        ("save", 1, "a", day(3), 90),
        ("delete", 1, "a", day(38), None),
        ("delete", 1, "emptied", day(0), None),
        ("delete", 3, "b", day(0), None),
        ("save", 2, "new", day(1), 7),
    ]
    change_rows = [
        (change_id, datetime(2024, 7, 1), *edit) for change_id, edit in enumerate(edits)
    ]
    counters_df = create_table_df(spark, "daily_activities", rows)
    changes_df = spark.createDataFrame(change_rows, CHANGE_SCHEMA)
    refreshed_df = refresh_forest_anomalies(
        materialize(forest_anomalies(counters_df), "days"), changes_df
    )
    plan = get_physical_plan(refreshed_df)
    assert "LeftAnti" not in plan and "SortMergeJoin" not in plan
    expected_df = forest_anomalies(apply_changes(counters_df, changes_df))
    assert sorted(refreshed_df.select(*expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
