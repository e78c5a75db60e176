"""Parse, validate and deduplicate counter dumps that were loaded as text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.parsing import (
    first_failure_reason,
    parse_date,
    parse_integer,
    parse_scenario,
)
from tallywatch.operators.sharding import sharded_join
from tallywatch.schemas import COUNTER_KEY
from tallywatch.sources.scratch import materialize


class RejectedRowError(ValueError):
    """Raised when a strict load finds an invalid staged row or a duplicate key."""


def parse_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Add typed columns and a rejection ``reason``, materialized so the text is parsed only once."""
    parsed_df = staged_df.withColumns(
        {
            "activity_id": parse_integer(F.trim("activity_text"), "bigint"),
            "activity_date": parse_date(F.trim("date_text")),
            "counter": parse_integer(F.trim("counter_text"), "int"),
        }
    )
    reason = first_failure_reason(
        bad_activity=F.col("activity_id").isNull(),
        bad_scenario=parse_scenario(F.col("scenario")).isNull(),
        bad_date=F.col("activity_date").isNull(),
        bad_counter=F.col("counter").isNull(),
    )
    return materialize(parsed_df.withColumn("reason", reason), "typed-staging")


def conform_activities(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid rows by key, keeping the most recently loaded row."""
    valid_df = parsed_df.filter(F.col("reason").isNull())
    return valid_df.groupBy(*COUNTER_KEY).agg(
        F.max_by("counter", "staging_id").alias("counter"),
        F.max("staging_id").alias("staging_id"),
        F.count("*").alias("source_rows"),
        (F.min("counter") != F.max("counter")).alias("has_conflict"),
    )


def staging_rejects(parsed_df: DataFrame, conformed_df: DataFrame) -> DataFrame:
    """Return rejected rows with their ``reason`` and, for duplicates, the ID of the retained row."""
    duplicate_keys_df = conformed_df.filter(F.col("source_rows") > 1).select(
        *COUNTER_KEY, F.col("staging_id").alias("kept_staging_id")
    )
    superseded_df = (
        sharded_join(
            parsed_df.filter(F.col("reason").isNull()),
            duplicate_keys_df,
            COUNTER_KEY,
            by="staging_id",
        )
        .filter(F.col("staging_id") != F.col("kept_staging_id"))
        .withColumn("reason", F.lit("duplicate_key"))
    )
    rejects_df = superseded_df.unionByName(
        parsed_df.dropna(subset="reason"), allowMissingColumns=True
    )
    staging_cols = parsed_df.drop("activity_id", "activity_date", "counter").columns
    return rejects_df.select(*staging_cols, "kept_staging_id")


def require_no_rejects(rejects_df: DataFrame) -> None:
    """Raise ``RejectedRowError`` identifying the first rejected row and its key, if any."""
    row = rejects_df.orderBy("staging_id").first()
    if row is not None:
        raise RejectedRowError(
            f"Row {row.staging_id} of {row.file_name} is rejected as {row.reason}: "
            f"key ({row.activity_text!r}, {row.scenario!r}, {row.date_text!r})"
        )
