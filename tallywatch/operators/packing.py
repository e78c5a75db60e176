"""Pack each series into a single row and apply NumPy kernels to packed rows.

A series has at most one row per day, so a packed row stays small regardless of the size of the
table or activity. Thousands of series are sent to Python in one Arrow batch, which avoids the
per-group overhead of ``applyInPandas``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A fitted model is much larger than its input, so results use a separate batch size.
ROWS_PER_RESULT_BATCH = 64
# Large enough for a kernel to group series of similar length and process them together.
ROWS_PER_CALL = 512
# Just below the largest block size for which glibc's allocator adjusts its thresholds.
MALLOC_WARMUP_BYTES = 30 * 2**20


def pack_days(counters: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Collect each series' date, counter and ``columns`` into a date-ordered ``days`` array."""
    day = F.struct("activity_date", "counter", *columns)
    return counters.groupBy(*keys).agg(F.sort_array(F.collect_list(day)).alias("days"))


def random_seed(keys: Sequence[str], seed: int | Column) -> Column:
    """Derive a per-row seed from ``seed`` and the key columns, so retries are deterministic."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)


def random_fraction(keys: Sequence[str], seed: int) -> Column:
    """Derive a deterministic, uniformly distributed value from 0 to 1 from the key columns."""
    return random_seed(keys, seed) / 2.0**63


def apply_kernel(
    df: DataFrame,
    kernel: Callable[..., tuple],
    input_cols: Sequence[Column],
    result_schema: str,
    consumes: Sequence[str] = (),
) -> DataFrame:
    """Append the columns that ``kernel`` computes from each row's ``input_cols``.

    Arrays are passed as NumPy arrays and nested arrays as lists of them. ``result_schema`` is the
    DDL schema of the returned tuple. Rows with a null input skip the kernel and get null results.
    Columns listed in ``consumes`` are dropped rather than sent back from Python.
    """

    def apply_per_row(row_args: list[tuple]) -> list[tuple]:
        return [kernel(*args) for args in row_args]

    return apply_batch_kernel(
        df, apply_per_row, input_cols, result_schema, consumes, ROWS_PER_RESULT_BATCH
    )


def apply_batch_kernel(
    df: DataFrame,
    kernel: Callable[[list[tuple]], Iterable[tuple]],
    input_cols: Sequence[Column],
    result_schema: str,
    consumes: Sequence[str] = (),
    rows_per_call: int = ROWS_PER_CALL,
) -> DataFrame:
    """Like ``apply_kernel``, but the kernel maps a batch of argument tuples to their results."""
    passthrough_fields = [field for field in df.schema if field.name not in consumes]
    result_fields = StructType.fromDDL(result_schema)
    schema = StructType([*passthrough_fields, *result_fields]).toNullable()
    names = schema.names
    num_passthrough = len(passthrough_fields)
    types = [to_arrow_type(field.dataType) for field in result_fields]

    def append_results(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_args = list(
            zip(*(_to_row_values(column) for column in batch.columns[num_passthrough:]))
        )
        valid_mask = [all(arg is not None for arg in args) for args in row_args]
        outputs = iter(kernel(list(compress(row_args, valid_mask))))
        results = [
            next(outputs) if is_valid else [None] * len(types)
            for is_valid in valid_mask
        ]
        result_arrays = [
            pa.array(values, dtype) for values, dtype in zip(zip(*results), types)
        ]
        return pa.record_batch(
            [*batch.columns[:num_passthrough], *result_arrays], names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _warm_up_allocator()
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_call):
                result_batch = append_results(batch.slice(start, rows_per_call))
                for offset in range(0, result_batch.num_rows, ROWS_PER_RESULT_BATCH):
                    yield result_batch.slice(offset, ROWS_PER_RESULT_BATCH)

    inputs = [
        column.alias(f"argument_{index}") for index, column in enumerate(input_cols)
    ]
    return df.select(*names[:num_passthrough], *inputs).mapInArrow(
        process_partition, schema
    )


def _warm_up_allocator() -> None:
    """Raise glibc's allocation thresholds to avoid page faults on a kernel's temporary arrays.

    glibc returns freed memory to the OS unless a larger block has already been freed (see
    ``M_MMAP_THRESHOLD`` in mallopt(3)). This block is never written, so it uses no physical memory.
    """
    np.empty(MALLOC_WARMUP_BYTES, np.uint8)


def _to_row_values(column: pa.Array):
    """Convert an Arrow column to per-row values; innermost lists are views of one NumPy array."""
    if not pa.types.is_list(column.type):
        return column.to_pylist() if column.null_count else column.to_numpy()
    flat_values = _to_row_values(column.flatten())
    row_values = []
    start = 0
    for length in column.value_lengths().to_pylist():
        row_values.append(
            None if length is None else flat_values[start : start + length]
        )
        start += length or 0
    return row_values
