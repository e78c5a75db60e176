"""Shared column expressions and helpers for passing input columns through an operator."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COLUMN = "row"


def pack_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into one struct to avoid name collisions with ``temp_columns``."""
    aliased_columns = [column.alias(name) for name, column in temp_columns.items()]
    return df.select(F.struct("*").alias(ROW_COLUMN), *aliased_columns)


def unpack_columns(
    df: DataFrame, outputs: dict[str, Column] | None = None
) -> DataFrame:
    """Reverse ``pack_columns`` and add ``outputs``, replacing input columns of the same name."""
    new_columns = {
        name.lower(): column.alias(name) for name, column in (outputs or {}).items()
    }
    input_columns = [
        new_columns.pop(name.lower(), F.col(ROW_COLUMN).getField(name).alias(name))
        for name in df.schema[ROW_COLUMN].dataType.names
    ]
    return df.select(*input_columns, *new_columns.values())


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    # On pure ASCII input, lower() is equivalent to translate() and several times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(value: Column) -> Column:
    """Return the SHA-256 digest as 32 bytes."""
    return F.unhex(F.sha2(value, 256))


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` equals ``fold``; false for null ids."""
    checksum = F.crc32(F.col(id_column).cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)
