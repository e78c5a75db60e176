"""Exact moments of integers, stored as a struct of count, sum and sum of squares.

Moments can be merged across partitions and micro-batches without rounding error, and values can be
retracted by subtraction. Statistics derived from them are independent of row order.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(38,0)"
FIELDS = ("n", "total", "squares")
SCHEMA = (
    f"struct<n: bigint, total: {EXACT_DECIMAL_TYPE}, squares: {EXACT_DECIMAL_TYPE}>"
)


def aggregate_moments(value: Column, copies: Column | None = None) -> Column:
    """Aggregate a group's values into moments, optionally weighted by ``copies``.

    Nulls are ignored. A negative weight retracts the value.
    """
    decimal_value = value.cast(EXACT_DECIMAL_TYPE)
    if copies is None:
        return _moments_struct(
            F.count(value), F.sum(decimal_value), F.sum(decimal_value * decimal_value)
        )
    n = F.sum(F.when(value.isNotNull(), copies).otherwise(0))
    return _moments_struct(
        n, F.sum(decimal_value * copies), F.sum(decimal_value * decimal_value * copies)
    )


def aggregate_int_moments(value: Column) -> Column:
    """Like ``aggregate_moments`` for up to four billion 32-bit values, without per-row decimals."""
    square = value.cast("bigint") * value
    high_sum = F.sum(F.shiftright(square, 31))
    low_sum = F.sum(square.bitwiseAND(2**31 - 1))
    return _moments_struct(
        F.count(value),
        F.sum(value).cast(EXACT_DECIMAL_TYPE),
        high_sum.cast(EXACT_DECIMAL_TYPE) * 2**31 + low_sum,
    )


def sum_moments(moments: Column, window: WindowSpec | None = None) -> Column:
    """Sum moments as an aggregate, or as a window function if ``window`` is given."""
    sums = [F.sum(moments[field]) for field in FIELDS]
    return _moments_struct(
        *(total if window is None else total.over(window) for total in sums)
    )


def combine_moments(base: Column, other: Column, sign: int = 1) -> Column:
    """Add ``other`` to ``base``, or subtract it if ``sign`` is -1."""
    return _moments_struct(
        *(F.zeroifnull(base[f]) + F.zeroifnull(other[f]) * sign for f in FIELDS)
    )


def mean(moments: Column) -> Column:
    """Return the mean, or null if there are no values."""
    return F.try_divide(moments["total"].cast("double"), moments["n"])


def deviation_from_mean(
    moments: Column, total: Column, count: Column | int = 1
) -> Column:
    """Return ``total - count * mean``, avoiding floating-point cancellation."""
    scaled = total.cast(EXACT_DECIMAL_TYPE) * moments["n"] - moments["total"] * count
    return F.try_divide(scaled.cast("double"), moments["n"])


def _moments_struct(*columns: Column) -> Column:
    return F.struct(*(column.alias(field) for field, column in zip(FIELDS, columns)))
