"""Apply Python functions to Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 1024


def map_column(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    on_task_end: Callable[[], None] = lambda: None,
) -> Column:
    """Apply ``func`` to slices of a column, and call ``on_task_end`` at the end of each task.

    The other columns stay in the JVM.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, split_batch(batch))
        on_task_end()

    # Marked non-deterministic only to stop a filter on the result from re-evaluating the UDF.
    return F.arrow_udf(map_batches, result_type).asNondeterministic()(column)


def split_batch(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Recursively halve a batch until each slice is within the size limits or is a single row."""
    if len(batch) > SLICE_ROWS or (len(batch) > 1 and batch.nbytes > SLICE_BYTES):
        yield from split_batch(batch[: len(batch) // 2])
        yield from split_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def find_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the (start, end) indices of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(pairwise([0, *boundaries.tolist(), len(values)])) if len(values) else []


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    lengths = lengths.astype(np.int64)
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
