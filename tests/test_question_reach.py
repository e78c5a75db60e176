"""Tests that each detector packs only the days selected by its own queries."""

from datetime import datetime, time

import pytest

from tallywatch.operators import questions
from tests.support.building import day, create_table_df


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0])
def test_days_outside_query_windows_are_not_packed(
    spark, monkeypatch, max_broadcast_rows
):
    rows = [
        (activity, "a", day(n), n % 9) for activity in (1, 2, 3) for n in range(100)
    ]
    now = datetime.combine(day(99), time())
    queries = [
        ("isolation_tree", 1, "9"),
        ("k_means", 1, "29"),
        ("isolation_tree", 3, "0"),
    ]
    requests = [(request_id, now, *query) for request_id, query in enumerate(queries)]
    packed_row_counts = []
    original_pack_days = questions.pack_days

    def spy_pack_days(days, *args):
        packed_row_counts.append(days.count())
        return original_pack_days(days, *args)

    monkeypatch.setattr(questions, "pack_days", spy_pack_days)
    results_df = questions.run_queries(
        questions.deduplicate_requests(
            create_table_df(spark, "anomaly_requests", requests)
        ),
        create_table_df(spark, "daily_activities", rows),
        max_broadcast_rows=max_broadcast_rows,
    )
    assert dict(results_df.select("request_id", "rows_selected").collect()) == {
        0: 10,
        1: 30,
        2: 100,
    }
    assert packed_row_counts == [110, 30]
