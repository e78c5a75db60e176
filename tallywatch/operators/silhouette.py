"""Measure how well each calendar field separates the counters of a series."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.kernels import kmeans as kernel
from tallywatch.operators.encoding import FIELDS, explode_fields, pack_calendar_series
from tallywatch.operators.packing import apply_kernel
from tallywatch.schemas import SERIES_KEY


def calendar_silhouette(
    counters: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Compute the silhouette score of each series' counters, grouped by each calendar field.

    The same metric is used to evaluate k-means. It is null for a field with one distinct value.
    """

    def compute_silhouette(values, field_values):
        groups, labels = np.unique(field_values, return_inverse=True)
        _, silhouette = kernel.evaluate_clustering(
            values[:, None].astype(float), labels
        )
        return len(groups), silhouette

    fields_df = pack_calendar_series(counters, fields).select(
        *SERIES_KEY, "days.counter", explode_fields("calendar", "seen")
    )
    input_cols = ["counter", "seen"]
    output_schema = "group_count bigint, silhouette double"
    scored_df = apply_kernel(
        fields_df,
        compute_silhouette,
        [F.col(name) for name in input_cols],
        output_schema,
        input_cols,
    )
    return scored_df.withColumn("silhouette", F.round("silhouette", 9))
