"""A small micro-batch must read a small share of the stored tables, however old its dates are."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tallywatch.plans import streams
from tallywatch.streaming.live_table import LiveTable
from tests.support.building import (
    add_parquet_file,
    create_arrow_table,
    day,
    write_tables,
)
from tests.support.running import in_background

ACTIVITIES = range(2000)
JULY = datetime(2024, 7, 1)
LONG_AGO = date(1970, 1, 1)
SECOND_BATCH = {
    "activity_changes": [
        (1, JULY, "save", 7, "web", LONG_AGO, 5),
        (2, JULY, "save", 7, "web", day(9), 5),
    ],
    "daily_activities": [(7, "web", LONG_AGO, 5), (7, "web", day(200), 5)],
    "counter_increments": [
        (-1, 7, "web", datetime(1970, 1, 1), JULY, 5),
        (-2, 7, "web", JULY, JULY, 5),
    ],
    "anomaly_requests": [(1, JULY, "k_means", 7, None)],
}
# Each job's streamed table, and the tables that a batch looks things up in.
STREAM_LOOKUP_TABLES = {
    streams.stream_activity_stats: ("activity_changes", ["counters", "baselines"]),
    streams.stream_change_ratio: ("daily_activities", ["change_ratios"]),
    streams.stream_kmeans_update: ("daily_activities", ["models"]),
    streams.stream_forest_scores: ("counter_increments", ["models", "totals"]),
    streams.stream_gate_alerts: ("counter_increments", ["counters", "gates"]),
    streams.stream_silences: ("counter_increments", ["heard"]),
    streams.stream_detect_requests: ("anomaly_requests", ["counters"]),
    streams.serve_live_requests: ("anomaly_requests", ["counters"]),
}


def count_scanned_rows(frame):
    """How many rows the file scans deliver when a frame is computed, from Spark's own metrics."""
    execution = frame._jdf.queryExecution()
    execution.toRdd().count()
    total, pending = 0, [execution.executedPlan()]
    while pending:
        node = pending.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            pending.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            pending.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        pending += [node.children().apply(at) for at in range(node.children().size())]
    return total


@pytest.fixture(scope="module")
def shares_read(spark, tmp_path_factory):
    """Per job, the largest share of each table that a read inside its second batch scans."""
    counters = [
        (n, "web", day(at), 10 + n * at % 7) for at in range(10) for n in ACTIVITIES
    ]
    times = [(n, JULY + timedelta(days=at)) for at in range(10) for n in ACTIVITIES]
    increments = [(at, n, "web", time, time, 1) for at, (n, time) in enumerate(times)]
    root = tmp_path_factory.mktemp("pruning")
    reads = defaultdict(list)
    read = LiveTable.read

    def watched_read(table, *arguments, **options):
        rows = read(table, *arguments, **options)
        if spark.sparkContext.getLocalProperty("streaming.sql.batchId") == "1":
            reads[Path(table.path)].append(
                count_scanned_rows(rows) / max(read(table).count(), 1)
            )
        return rows

    def run(job):
        (feed, tables), folder = STREAM_LOOKUP_TABLES[job], root / job.__name__
        data_dir = write_tables(
            folder, daily_activities=counters, counter_increments=increments
        )
        job(spark, data_dir, data_dir)
        add_parquet_file(data_dir, feed, create_arrow_table(feed, SECOND_BATCH[feed]))
        job(spark, data_dir, data_dir)
        return {table: max(reads[folder / table]) for table in tables}

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LiveTable, "read", watched_read)
        with in_background(run, [(job,) for job in STREAM_LOOKUP_TABLES]) as futures:
            yield futures


@pytest.mark.parametrize("job", STREAM_LOOKUP_TABLES, ids=lambda job: job.__name__)
def test_a_small_batch_reads_under_a_tenth_of_each_table(shares_read, job):
    shares = shares_read[job,].result()
    assert all(0 < share < 0.1 for share in shares.values()), shares
