"""Read the counter table from a relational database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.operators.series import (
    filter_activity,
    filter_recent_days,
    window_start,
)

# Maps database column names to internal column names.
COLUMN_NAMES = {
    "Activity_ID": "activity_id",
    "Scenario": "scenario",
    "Date": "activity_date",
    "Counter": "counter",
}
COLUMN_TYPES = "Activity_ID bigint, Scenario string, Date date, Counter int"
# Spark redacts config values from its logs when the key contains "password".
CREDENTIAL_CONFIG_KEYS = {
    name: f"spark.tallywatch.jdbc.{name}" for name in ("user", "password")
}
JDBC_FETCH_SIZE = 10_000
# Without a window, the JDBC partition bounds assume this many days of history.
TYPICAL_HISTORY_DAYS = 1_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for the counter table. Every executor must be able to reach ``url``.

    Attributes:
        url: The JDBC URL.
        table: The name of the counter table.
        connections: The maximum number of concurrent connections.
        options: Extra Spark JDBC options. These override credentials read from
            ``CREDENTIAL_CONFIG_KEYS``.
    """

    url: str
    table: str = "daily_activities"
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


def read_database(
    spark: SparkSession,
    database: Database,
    activity_id: int | None = None,
    window_days: int = 0,
    today: date | None = None,
) -> DataFrame:
    """Read counters for one or all activities in a window. Both filters are pushed down.

    The read is partitioned by date, which also avoids skew from a single large activity. The first
    and last partitions are open-ended, so dates outside the bounds are still read.
    """
    today = today or date.today()
    lower_bound, upper_bound = sorted(
        [window_start(window_days or TYPICAL_HISTORY_DAYS, today), today]
    )
    credentials = {
        name: spark.conf.get(key, None) for name, key in CREDENTIAL_CONFIG_KEYS.items()
    }
    options = {
        "url": database.url,
        "dbtable": database.table,
        "customSchema": COLUMN_TYPES,
        "fetchsize": JDBC_FETCH_SIZE,
        "partitionColumn": "Date",
        "lowerBound": lower_bound.isoformat(),
        "upperBound": upper_bound.isoformat(),
        "numPartitions": database.connections,
        **{name: value for name, value in credentials.items() if value is not None},
        **database.options,
    }
    raw_df = spark.read.format("jdbc").options(**options).load()
    counters_df = raw_df.select(*COLUMN_NAMES).toDF(*COLUMN_NAMES.values())
    return filter_recent_days(
        filter_activity(counters_df, activity_id), window_days, today
    )
