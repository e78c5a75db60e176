"""Read and write JSON save request payloads, and strictly parse their bodies.

Example body: ``{"id":{"activityId":7,"scenario":"web","date":"2024-01-31"},"counter":5}``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.functions.parsing import (
    first_failure_reason,
    parse_date,
    parse_integer,
    parse_scenario,
)
from tallywatch.schemas import COUNTER_KEY, TABLE_SCHEMAS

STATUS_OK = "ok"
# Read numbers as strings so that 1.0 and 1e3 can be rejected; a variant distinguishes 7 from "7".
BODY_SCHEMA = (
    "id struct<activityId: string, scenario: variant, date: string>, counter string"
)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def land_payloads(payloads: DataFrame, path: str) -> None:
    """Deduplicate payloads and write them as JSON Lines, preserving each raw body."""
    payloads.distinct().write.json(path)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read landed payloads."""
    return spark.read.schema(TABLE_SCHEMAS["activity_payloads"]).json(
        path, mode="FAILFAST"
    )


def parse_saves(payloads: DataFrame) -> DataFrame:
    """Parse each payload into a ``status`` plus its key and counter, or ``refused_body`` if invalid.

    A missing or null counter defaults to 0.
    """
    save = F.col("save")
    scenario = F.col("save.id.scenario")
    scenario_text = F.when(
        F.schema_of_variant(scenario) == "STRING", scenario.cast("string")
    )
    parsed_columns = {
        "activity_id": parse_integer(save["id"]["activityId"], "bigint"),
        "scenario": parse_scenario(scenario_text),
        "activity_date": parse_date(save["id"]["date"]),
        "counter": parse_integer(F.coalesce(save["counter"], F.lit("0")), "int"),
    }
    # The nested schema skips a non-object id and would fall back to an earlier duplicate id field.
    is_id_mistyped = ~F.col("outline.id").startswith("{")
    failure_reason = first_failure_reason(
        malformed=F.col("outline").isNull(),
        bad_key=F.greatest(
            is_id_mistyped, *(F.col(name).isNull() for name in COUNTER_KEY)
        ),
        bad_counter=F.col("counter").isNull(),
    )
    is_accepted = F.col("status") == STATUS_OK
    return (
        payloads.withColumn(
            "save", F.from_json("body", BODY_SCHEMA, STRICT_JSON_OPTIONS)
        )
        .withColumn("outline", _parse_top_level_object(F.col("body")))
        .withColumns(parsed_columns)
        .withColumn("status", F.coalesce(failure_reason, F.lit(STATUS_OK)))
        .select(
            "payload_id",
            "status",
            *(F.when(is_accepted, F.col(name)).alias(name) for name in parsed_columns),
            F.when(~is_accepted, F.col("body")).alias("refused_body"),
        )
    )


def get_latest_accepted_counters(saves: DataFrame) -> DataFrame:
    """Return the latest accepted counter for each key, ordered by ``payload_id``."""
    latest_counter = F.max_by("counter", "payload_id").alias("counter")
    accepted = saves.filter(F.col("status") == STATUS_OK)
    return accepted.groupBy(*COUNTER_KEY).agg(
        latest_counter, F.max("payload_id").alias("payload_id")
    )


def filter_rejected_saves(saves: DataFrame) -> DataFrame:
    """Return the rejected payloads with their status and raw body."""
    rejected = saves.filter(F.col("status") != STATUS_OK)
    return rejected.select("payload_id", "status", F.col("refused_body").alias("body"))


def _parse_top_level_object(body: Column) -> Column:
    """Return a struct with the last ``id`` as a string, or null if the body is not one JSON object.

    Spark stops parsing after the first value. To detect trailing content, the body is wrapped in
    an array followed by a sentinel containing its hash. The sentinel is the second and last
    element only if the body is exactly one value.
    """
    body_hash = F.md5(body)
    wrapped = F.concat(F.lit("["), body, F.lit(',{"id":"'), body_hash, F.lit('"}]'))
    elements = F.from_json(wrapped, "array<struct<id: string>>", STRICT_JSON_OPTIONS)
    is_single_value = F.slice(elements, 2, 2)["id"] == F.array(body_hash)
    return F.when(is_single_value & body.rlike(r"\A[ \t\r\n]*\{"), F.get(elements, 0))
