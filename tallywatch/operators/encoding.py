"""One-hot encode calendar features using a separate vocabulary per series.

In a packed row, ``calendar`` maps each field to its value on every day, and ``vocabulary`` maps
each field to its distinct values in descending order of frequency. The last category is dropped
from the vector, so a constant field adds no dimensions. This matches MLlib's ``StringIndexer``
and ``OneHotEncoder``, but encodes all series in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.arrays import one_hot
from tallywatch.functions.dates import CALENDAR_FIELDS, calendar_map
from tallywatch.operators.packing import pack_days
from tallywatch.operators.series import drop_null_counters
from tallywatch.operators.sharding import repartition_for_compute
from tallywatch.schemas import COUNTER_KEY, SERIES_KEY

FIELDS = tuple(CALENDAR_FIELDS)
_CYCLE_LENGTHS = {
    "day_of_week": 7,
    "day_of_month": 31,
    "month_of_year": 12,
    "quarter_of_year": 4,
}


def with_calendar(packed: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add a ``calendar`` map from each field to its values on the packed row's days."""
    field_values = [
        F.transform("days.activity_date", CALENDAR_FIELDS[field]) for field in fields
    ]
    return packed.withColumn(
        "calendar", F.map_from_arrays(F.lit(list(fields)), F.array(*field_values))
    )


def pack_calendar_series(
    counters: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return one row per series with its stored ``days`` and their ``calendar``."""
    return with_calendar(
        pack_days(
            repartition_for_compute(drop_null_counters(counters), SERIES_KEY),
            SERIES_KEY,
        ),
        fields,
    )


def with_vocabulary(packed: DataFrame) -> DataFrame:
    """Add a ``vocabulary`` column built from each row's calendar."""
    categories_sql = """transform(array_distinct(seen), value -> named_struct(
        'feature_value', value,
        'frequency', bigint(size(seen) - size(array_remove(seen, value)))))"""
    vocabulary_sql = f"transform_values(calendar, (field, seen) -> {_sort_by_frequency_sql(categories_sql)})"
    return packed.withColumn("vocabulary", F.expr(vocabulary_sql))


def pack_encoded_series(
    counters: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return one row per series with its ``days``, ``calendar`` and ``vocabulary``."""
    return with_vocabulary(pack_calendar_series(counters, fields))


def default_vocabulary(fields: Sequence[str] = FIELDS) -> Column:
    """Return the fallback vocabulary for a series with no history: all values of cyclic fields."""

    def default_categories(field: str) -> Column:
        values_sql = f"sequence(1, {_CYCLE_LENGTHS.get(field, 1)})"
        return F.expr(
            f"transform({values_sql}, v -> struct(v AS feature_value, 0L AS frequency))"
        )

    return F.map_from_arrays(
        F.lit(list(fields)), F.array(*map(default_categories, fields))
    )


def build_pooled_vocabulary(
    days: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Build vocabularies from per-date row counts, for groups too large to pack into one row."""
    frequencies = (
        days.groupBy(*keys, "activity_date")
        .count()
        .repartition(*keys)
        .select(*keys, "count", explode_fields(calendar_map(fields), "feature_value"))
        .groupBy(*keys, "feature", "feature_value")
        .agg(F.sum("count").alias("frequency"))
    )
    categories_template = (
        "collect_list(struct(feature_value, frequency)) FILTER (WHERE feature = '{}')"
    )
    sorted_categories = F.array(
        *(
            F.expr(_sort_by_frequency_sql(categories_template.format(field)))
            for field in fields
        )
    )
    vocabulary = F.map_from_arrays(F.lit(list(fields)), sorted_categories)
    return frequencies.groupBy(*keys).agg(vocabulary.alias("vocabulary"))


def vocabulary_values() -> Column:
    """Return the row's vocabulary as one value array per field, without names or frequencies."""
    return F.expr("transform(map_values(vocabulary), levels -> levels.feature_value)")


def explode_fields(field_map: Column | str, value_alias: str) -> Column:
    """Explode a map of fields into a ``feature`` column and a value column named ``value_alias``.

    ``explode_outer`` avoids an emptiness check that would evaluate the map a second time.
    """
    return F.explode_outer(field_map).alias("feature", value_alias)


def select_features(counters: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Count each calendar field's distinct values per series and flag the non-constant fields."""
    distinct_count = F.size(F.array_distinct("seen")).cast("bigint")
    return (
        pack_calendar_series(counters, fields)
        .select(*SERIES_KEY, explode_fields("calendar", "seen"))
        .select(*SERIES_KEY, "feature", distinct_count.alias("distinct_values"))
        .withColumn("is_selected", F.col("distinct_values") > 1)
    )


def encode_categories(counters: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return each category's frequency, index and one-hot vector, per series and varying field."""
    index = F.col("category_index")
    width = F.col("width")
    return (
        pack_encoded_series(counters, fields)
        .select(*SERIES_KEY, explode_fields("vocabulary", "levels"))
        .withColumn("width", F.size("levels") - 1)
        .filter(width > 0)
        .select(
            *SERIES_KEY,
            "feature",
            width,
            F.posexplode("levels").alias("category_index", "level"),
        )
        .select(
            *SERIES_KEY,
            "feature",
            "level.*",
            index,
            one_hot(index, width).alias("one_hot"),
        )
    )


def assemble_features(counters: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Build each stored day's feature vector: the unscaled counter, then the one-hot fields."""

    def encode_field(field_index: int, field: str) -> Column:
        categories = F.col("known")[field_index]
        position = F.array_position(categories, CALENDAR_FIELDS[field]("activity_date"))
        return one_hot(position.cast("int") - 1, F.size(categories) - 1)

    encoded_fields = [
        encode_field(field_index, field) for field_index, field in enumerate(fields)
    ]
    features = F.concat(F.array(F.col("counter").cast("double")), *encoded_fields)
    return (
        pack_encoded_series(counters, fields)
        .select(*SERIES_KEY, "days", vocabulary_values().alias("known"))
        .select(*SERIES_KEY, "known", F.inline("days"))
        .select(*COUNTER_KEY, features.alias("features"))
        .withColumn("feature_count", F.size("features"))
    )


def _sort_by_frequency_sql(categories_sql: str) -> str:
    """Return SQL sorting categories by descending frequency, then as strings (10 before 2)."""
    sort_keys = "-level.frequency AS rarity, string(level.feature_value) AS text"
    return f"sort_array(transform({categories_sql}, level -> struct({sort_keys}, level AS level))).level"
