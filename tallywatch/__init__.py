"""Detect anomalous days in large collections of daily counters with Spark."""

import sys

from pyspark import cloudpickle

from tallywatch.operators.detection import detect
from tallywatch.operators.forest import ForestParams, forest_anomalies
from tallywatch.operators.kmeans import KMeansParams, kmeans_anomalies
from tallywatch.operators.series import as_counters
from tallywatch.sources.database import Database, read_database
from tallywatch.sources.tables import read_counters
from tallywatch.sources.versions import publish, read_published

__all__ = [
    "Database",
    "ForestParams",
    "KMeansParams",
    "as_counters",
    "detect",
    "forest_anomalies",
    "kmeans_anomalies",
    "publish",
    "read_counters",
    "read_database",
    "read_published",
]

# Serialize the few functions that run in Python workers by value, so the package does not need to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
