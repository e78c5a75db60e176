"""Incrementally refresh stored forest results, refitting only the series that changed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions import moments
from tallywatch.operators import forest
from tallywatch.operators.changes import compare_changes, filter_valid_changes
from tallywatch.operators.forest import DEFAULTS, ForestParams
from tallywatch.operators.gate import derive_gate, join_gates, keyed_moments
from tallywatch.operators.sharding import SHARD, with_shard
from tallywatch.schemas import ACTIVITY_KEY, COUNTER_KEY, SERIES_KEY
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import write_parquet
from tallywatch.sources.versions import get_current_version, new_version

SCORE_COLUMNS = [*COUNTER_KEY, "counter", "is_filled", "score", "score_threshold"]
_FEED_LABEL = "feed_"


def refresh_published_results(
    table: str, history_path: str, changes: DataFrame, params: ForestParams = DEFAULTS
) -> DataFrame:
    """Apply a change feed to the published forest results in ``table``, on top of any earlier feeds.

    For each version, ``history_path`` stores the latest change per key so far, including deletes,
    so an older change that arrives in a later feed is ignored. Versions are named after their
    feed, which makes a rerun idempotent and leaves ``refitted`` unchanged.
    """
    spark = changes.sparkSession
    feed = materialize(_deduplicate_changes(changes), "feed")
    row_count, checksum = feed.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("*")))
    ).first()
    label = f"{_FEED_LABEL}{row_count}_{checksum}"
    current_path = get_current_version(spark, table)
    results = spark.read.parquet(current_path)
    current_name = current_path.rpartition("/")[2]
    if current_name.endswith(label):
        return results

    was_refreshed = _FEED_LABEL in current_name
    prior_changes = (
        spark.read.parquet(f"{history_path}/{current_name}")
        if was_refreshed
        else feed.limit(0)
    )
    candidate_changes = feed.unionByName(
        prior_changes.join(feed, COUNTER_KEY, "left_semi")
    )
    with new_version(spark, table, label) as version_path:
        refreshed = write_parquet(
            refresh_forest_anomalies(results, candidate_changes, params), version_path
        )
        latest_changes = _deduplicate_changes(feed.unionByName(prior_changes))
        write_parquet(
            latest_changes, f"{history_path}/{version_path.rpartition('/')[2]}"
        )
    return refreshed


def refresh_forest_anomalies(
    results: DataFrame, changes: DataFrame, params: ForestParams = DEFAULTS
) -> DataFrame:
    """Return the ``forest_anomalies`` output after applying the changes, with a ``refitted`` flag.

    ``results`` must come from the detector or an earlier refresh with the same ``params``.
    It already contains the counters, so the counter table is not read. The gate is reapplied to
    every series because the activity's baseline may have changed.
    """
    affected_keys = filter_valid_changes(changes).select(*SERIES_KEY).distinct()
    compared = compare_changes(
        _select_stored_counters(results.join(affected_keys, SERIES_KEY, "left_semi")),
        changes,
    )
    counter_changed = ~F.col("new_counter").eqNullSafe(F.col("old_counter"))
    changed_series = materialize(
        compared.withColumn(
            "is_changed",
            F.bool_or(counter_changed).over(Window.partitionBy(*SERIES_KEY)),
        )
        .filter("is_changed")
        .select(*COUNTER_KEY, F.col("new_counter").alias("counter")),
        "changed-series",
    )

    rescored = forest.unpack_scored_days(
        forest.fit_series(forest.pack_series(changed_series, params), params)
    )
    gates = _recompute_gates(
        _union_old_and_refitted(_select_stored_counters(results), changed_series),
        params.gate_width,
    )
    # Use the gate join to filter out stale rows, which avoids a separate shuffle.
    days = join_gates(
        with_shard(_union_old_and_refitted(results.select(*SCORE_COLUMNS), rescored)),
        gates,
    )
    is_changed = F.array_contains("changed_scenarios", F.col("scenario")).eqNullSafe(
        True
    )
    classified = forest.with_verdict(days.filter(F.col("refitted") | ~is_changed))
    return classified.select(*SCORE_COLUMNS, "passes_gate", "is_anomaly", "refitted")


def _union_old_and_refitted(old_df: DataFrame, refitted_df: DataFrame) -> DataFrame:
    return old_df.withColumn("refitted", F.lit(False)).unionByName(
        refitted_df.withColumn("refitted", F.lit(True))
    )


def _recompute_gates(counters: DataFrame, width: int) -> DataFrame:
    """Return each shard's ``changed_scenarios`` and gate, using the latest version of each series."""
    series_moments = keyed_moments(counters, F.col("counter")).alias("gate")
    versions = with_shard(counters.groupBy(*SERIES_KEY, "refitted").agg(series_moments))
    series = (
        versions.repartition(*ACTIVITY_KEY, SHARD)
        .groupBy(*SERIES_KEY, SHARD)
        .agg(
            F.max_by("gate", "refitted").alias("gate"),
            F.max("refitted").alias("refitted"),
        )
    )
    shards = series.groupBy(*ACTIVITY_KEY, SHARD).agg(
        moments.sum_moments(F.col("gate")).alias("gate"),
        F.collect_list(F.when(F.col("refitted"), F.col("scenario"))).alias(
            "changed_scenarios"
        ),
    )
    activity_moments = moments.sum_moments(
        F.col("gate"), Window.partitionBy(*ACTIVITY_KEY)
    )
    return derive_gate(shards, activity_moments, width=width)


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each key."""
    change = F.struct("changed_at", "change_id", "op", "counter")
    latest = (
        filter_valid_changes(changes)
        .groupBy(*COUNTER_KEY)
        .agg(F.max(change).alias("latest"))
    )
    return latest.select(*COUNTER_KEY, "latest.*")


def _select_stored_counters(results: DataFrame) -> DataFrame:
    return results.filter(~F.col("is_filled")).select(*COUNTER_KEY, "counter")
