"""Entry point for a single detection request, dispatched by model type."""

import re
from datetime import date

from pyspark.sql import DataFrame

from tallywatch.operators import forest, kmeans
from tallywatch.operators.features import calendar_features
from tallywatch.operators.forest import ForestParams
from tallywatch.operators.kmeans import KMeansParams
from tallywatch.operators.requests import FOREST, KMEANS
from tallywatch.operators.series import filter_activity, filter_recent_days


def detect(
    counters: DataFrame,
    model_type: str,
    activity_id: int | None = None,
    window_days: int | str | None = 0,
    today: date | None = None,
    *,
    forest_params: ForestParams = forest.DEFAULTS,
    kmeans_params: KMeansParams = kmeans.DEFAULTS,
) -> DataFrame:
    """Run the selected detector and return the days it flags as anomalies.

    Args:
        counters: The counter table.
        model_type: ``isolation_tree`` or ``k_means``.
        activity_id: The activity to analyze, or ``None`` for all.
        window_days: Days to look back from ``today``, as an integer or a string. 0 or ``None``
            means all history.
        today: The reference date for the lookback window. Defaults to the current date.

    Raises:
        ValueError: If the model is unknown or the window is not a valid number of days.
    """
    if model_type not in (FOREST, KMEANS):
        raise ValueError(
            f"Unknown model {model_type!r}; choose {FOREST!r} or {KMEANS!r}"
        )
    if isinstance(window_days, str) and re.fullmatch("[+-]?[0-9]+", window_days):
        window_days = int(window_days)
    window_length = 0 if window_days is None else window_days
    filtered_counters = filter_recent_days(
        filter_activity(counters, activity_id), window_length, today
    )
    if model_type == FOREST:
        predictions = forest.forest_candidates(filtered_counters, forest_params)
    else:
        predictions = calendar_features(
            kmeans.kmeans_anomalies(filtered_counters, kmeans_params)
        )
    return predictions.filter("is_anomaly").drop("is_anomaly")
