"""Builders for small test inputs."""

import uuid
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallywatch.schemas import COUNTER_SCHEMA, TABLE_SCHEMAS

DEFAULT_START_DATE = date(2024, 1, 1)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset, start=DEFAULT_START_DATE):
    """Return the date ``offset`` days after ``start``."""
    return start + timedelta(days=offset)


def build_series_rows(values, activity_id=1, scenario="web", start=DEFAULT_START_DATE):
    """Build counter rows for consecutive dates, skipping dates whose value is ``None``."""
    return [
        (activity_id, scenario, day(offset, start), value)
        for offset, value in enumerate(values)
        if value is not None
    ]


def create_counter_df(spark, rows):
    """Create a counter DataFrame from tuples."""
    return spark.createDataFrame(
        create_arrow_table("daily_activities", rows), COUNTER_SCHEMA
    )


def create_table_df(spark, table_name, rows):
    """Create a DataFrame from tuples using the schema of the named input table."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def create_arrow_table(table_name, rows):
    """Create an Arrow table from tuples using the schema of the named input table."""
    fields = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def add_parquet_file(data_dir, table_name, table):
    """Atomically add a Parquet file to a table so running streams never read a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / ".incoming")
    (table_dir / ".incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **rows):
    """Write all input tables, leaving any without supplied rows empty."""
    for table_name in TABLE_SCHEMAS:
        add_parquet_file(
            data_dir,
            table_name,
            create_arrow_table(table_name, rows.get(table_name, [])),
        )
    return str(data_dir)
