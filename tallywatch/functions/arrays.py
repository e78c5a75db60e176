"""Array column expressions for rows that store an entire series."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_generated_column(value: Column) -> Column:
    """Wrap the value in a generator so Catalyst does not inline it into downstream filters.

    If inlined into a lambda, an array statistic would be recomputed for every element.
    """
    return F.explode(F.array(value))


def array_tail(values: Column) -> Column:
    """Drop the first element. Zip the result with the original array to pair adjacent elements."""
    return F.slice(values, 2, F.size(values))


def percentile_rank(values: Column, percent: int) -> Column:
    """Return the percentile's 1-based rank among ``n`` values: ``ceil(n * percent / 100)``."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must lie between 1 and 100, not {percent}")
    return F.ceil(F.array_size(values).cast("bigint") * percent / 100).cast("int")


def nearest_rank_percentile(values: Column, percent: int) -> Column:
    """Return the nearest-rank percentile of the values."""
    return F.get(F.sort_array(values), percentile_rank(values, percent) - 1)


def one_hot(index: Column, width: Column) -> Column:
    """One-hot encode ``index`` as ``width`` doubles. An out-of-range index gives all zeros."""
    zero = F.lit(0.0)
    before = F.array_repeat(zero, index)
    after = F.array_repeat(zero, width - index - 1)
    encoded = F.concat(before, F.array(F.lit(1.0)), after)
    return F.when(index.between(0, width - 1), encoded).otherwise(
        F.array_repeat(zero, width)
    )


def zip_named(**arrays: Column) -> Column:
    """Zip arrays into an array of structs with the given field names, padding with nulls."""
    return F.arrays_zip(*(values.alias(name) for name, values in arrays.items()))
