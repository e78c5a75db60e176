"""Jobs that serve detection requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.operators import comparison, detection, questions, requests, responses
from tallywatch.plans.outputs import resolve_output_folder
from tallywatch.sources.database import Database, read_database
from tallywatch.sources.tables import read_counters, read_table
from tallywatch.sources.versions import new_version, publish


def detect(
    spark: SparkSession,
    data_dir: str,
    model_type: str,
    activity_id: int | None = None,
    window_days: int = 0,
    today: date | None = None,
) -> DataFrame:
    """Run one detection query and return the days flagged by 'isolation_tree' or 'k_means'."""
    counters_df = read_counters(spark, data_dir)
    return detection.detect(counters_df, model_type, activity_id, window_days, today)


def respond(
    spark: SparkSession,
    source: str,
    model_type: str,
    activity_id: int,
    window_days: str = "0",
    today: date | None = None,
) -> DataFrame:
    """Return the response code and text for a single detection request.

    ``source`` is either a folder of tables or a JDBC URL. JDBC credentials are read from the
    ``spark.tallywatch.jdbc.user`` and ``spark.tallywatch.jdbc.password`` config keys.
    """
    today = today or date.today()
    request_df = spark.range(1).select(
        F.col("id").alias("request_id"),
        F.lit(today).cast("timestamp_ntz").alias("requested_at"),
        F.lit(model_type).cast("string").alias("model_type"),
        F.lit(activity_id).cast("bigint").alias("activity_id"),
        F.lit(window_days).cast("string").alias("window_days"),
    )
    if source.startswith("jdbc:"):
        counters_df = read_database(spark, Database(source), activity_id, today=today)
    else:
        counters_df = read_counters(spark, source)
    lines_df = responses.build_response_lines(
        responses.route_requests(request_df), counters_df
    )
    return responses.build_response_texts(lines_df).drop("request_id")


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, resolve its window and count the rows and series it selects."""
    requests_df = read_table(spark, data_dir, "anomaly_requests")
    return requests.request_outcomes(requests_df, read_counters(spark, data_dir))


def requested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counter rows selected by the requests, with a request count per row."""
    requests_df = read_table(spark, data_dir, "anomaly_requests")
    return requests.requested_rows(requests_df, read_counters(spark, data_dir))


def detect_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish results for valid requests as ``answers``, and the rest as ``refused_requests``."""
    folder = resolve_output_folder(spark, output_dir)
    requests_df = read_table(spark, data_dir, "anomaly_requests")
    rejected_df = requests.validate_requests(requests_df).filter(
        F.col("status") != requests.OK
    )
    publish(rejected_df.drop("from_day"), f"{folder}/refused_requests")
    queries_df = questions.deduplicate_requests(requests_df)
    results_df = questions.run_queries(
        queries_df, read_counters(spark, data_dir)
    ).select(
        "request_id",
        "model_type",
        "activity_id",
        requests.from_date(),
        "scenario",
        "days_examined",
        F.col("anomalies.activity_date").alias("anomaly_dates"),
    )
    return publish(results_df, f"{folder}/answers")


def request_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the response code and text for each request; equivalent requests share a response.

    Response texts are published as JSON files in ``responses``, and ``routes`` maps each request
    to its response.
    """
    folder = resolve_output_folder(spark, output_dir)
    requests_df = read_table(spark, data_dir, "anomaly_requests")
    routes_df = publish(responses.route_requests(requests_df), f"{folder}/routes")
    lines_df = responses.build_response_lines(routes_df, read_counters(spark, data_dir))
    with new_version(spark, f"{folder}/responses") as version_path:
        responses.build_response_texts(lines_df).write.json(version_path)
    return lines_df


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both detectors and report, per series, which days both of them flag."""
    return comparison.detector_agreement(read_counters(spark, data_dir))


def detector_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject a spike or an outage into each series and publish the detection rate as ``recall``."""
    folder = resolve_output_folder(spark, output_dir)
    trials_df = comparison.detector_recall(read_counters(spark, data_dir))
    trials_df = publish(trials_df, f"{folder}/recall_trials")
    publish(comparison.summarize_recall(trials_df), f"{folder}/recall")
    return trials_df
