"""Test skewed joins for correctness, broadcast thresholds and partition balance."""

import pytest
from pyspark.sql import functions as F

from tallywatch.llm import joins
from tests.llm.corpora import sort_rows
from tests.support.comparing import get_physical_plan


@pytest.fixture(autouse=True)
def only_measured_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def create_skewed_df(spark):
    """Create rows where 1/3 share a matched join key, 1/3 an unmatched key, and 1/6 a null key."""
    id_mod_3 = F.col("id") % 3
    id_mod_6 = F.col("id") % 6
    join_key = (
        F.when(id_mod_3 == 0, 5)
        .when(id_mod_3 == 1, -1)
        .when(id_mod_6 == 5, F.col("id"))
    )
    return spark.range(6000, numPartitions=12).withColumn("key", join_key)


def create_two_rows_per_key_df(spark):
    return spark.range(400, numPartitions=2).selectExpr(
        "id % 200 AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = create_skewed_df(spark)
    lookup_df = create_two_rows_per_key_df(spark)
    salted_df = joins.salted_join(skewed_df, lookup_df, "key", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert sort_rows(salted_df.collect()) == sort_rows(expected_df.collect())


def test_salting_reduces_partition_skew_without_aqe(spark, configure):
    def get_max_partition_size(df):
        return max(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )

    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df = create_skewed_df(spark)
    lookup_df = create_two_rows_per_key_df(spark).filter("value < 200")
    assert get_max_partition_size(skewed_df.join(lookup_df, "key", "left")) >= 2000
    assert (
        get_max_partition_size(joins.salted_join(skewed_df, lookup_df, "key", "left"))
        < 1000
    )


def test_salted_join_handles_empty_inputs(spark):
    skewed_df = create_skewed_df(spark)
    lookup_df = create_two_rows_per_key_df(spark)
    assert joins.salted_join(skewed_df.limit(0), lookup_df, "key").count() == 0
    assert (
        joins.salted_join(skewed_df, lookup_df.limit(0), "key", "left").count() == 6000
    )


@pytest.mark.parametrize("limit, is_broadcast", [(10, True), (9, False)])
def test_broadcasts_lookup_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    fixed_width_df = joins.lookup_join(spark.range(50), spark.range(10), "id")
    variable_width_df = joins.join_variable_width_lookup(
        spark.range(50), spark.range(10), "id", F.lit(8), 8 * limit
    )
    for joined_df, expected_count in ((fixed_width_df, 10), (variable_width_df, 50)):
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == expected_count
