"""Helpers for comparing results regardless of row order."""

import io
import math
from collections import defaultdict
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa

from tallywatch.schemas import TABLE_SCHEMAS

TOLERANCE = 2e-9


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df):
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_records(result):
    """Collect the rows of a DataFrame or Arrow table as dictionaries."""
    return _to_arrow(result).to_pylist()


def group_by_keys(result, *keys):
    """Group rows by the key columns, ordering each group by ``activity_date`` if present."""
    groups = defaultdict(list)
    for row in sorted(
        collect_records(result), key=lambda row: str(row.get("activity_date"))
    ):
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def group_by_series(result):
    """Group rows by the series key, ``(activity_id, scenario)``."""
    return group_by_keys(result, "activity_id", "scenario")


def assert_same_rows(actual, expected):
    """Assert that column names, types and values match, within floating-point tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _get_column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_rows(table):
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    return zip(*(column.to_pylist() for column in table.sort_by(sort_keys).columns))


def _is_close(ours, theirs):
    if isinstance(ours, list | tuple) and isinstance(theirs, list | tuple):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return ours == theirs
