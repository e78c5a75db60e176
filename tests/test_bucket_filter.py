"""Test that the bucket filter compiles regardless of how many buckets a batch touches."""

import pytest

from tallywatch.sources.buckets import BUCKET, Bucketing


@pytest.mark.parametrize("keys", [500, 15_000])
def test_filter_compiles_and_selects_only_batch_buckets(spark, configure, keys):
    configure("spark.sql.codegen.fallback", "false")
    bucketing = Bucketing(["id"])
    bucketed_df = bucketing.with_bucket(spark.range(20_000)).localCheckpoint()
    rows = bucketed_df.collect()
    batch_buckets = {row[BUCKET] for row in rows if row.id < keys}
    actual = bucketed_df.filter(bucketing.near(spark.range(keys))).collect()
    assert actual == [row for row in rows if row[BUCKET] in batch_buckets]
