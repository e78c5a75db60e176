"""Tests that the grouped stages match their MLlib counterparts on a single series."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tallywatch.operators import encoding, kmeans, kmeans_models
from tallywatch.operators.features import calendar_features
from tallywatch.operators.kmeans import KMeansParams
from tallywatch.schemas import COUNTER_KEY
from tests.support.building import create_counter_df, day, build_series_rows
from tests.support.comparing import assert_same_rows


@pytest.fixture(scope="module")
def counters(spark):
    rng = np.random.default_rng(3)
    values = [int(rng.poisson(40)) if rng.random() < 0.8 else None for _ in range(300)]
    return create_counter_df(spark, build_series_rows(values, start=day(-100)))


@pytest.fixture(scope="module")
def vectors(counters):
    index_cols, one_hot_cols = (
        [f"{field}_{suffix}" for field in encoding.FIELDS] for suffix in "ib"
    )
    stages = [
        StringIndexer(inputCols=list(encoding.FIELDS), outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=["counter", *one_hot_cols], outputCol="features"),
    ]
    calendar_df = calendar_features(counters)
    return (
        Pipeline(stages=stages)
        .fit(calendar_df)
        .transform(calendar_df)
        .select(*COUNTER_KEY, "features")
    )


def test_feature_vectors_match_mllib_pipeline(counters, vectors):
    expected = vectors.withColumn("features", vector_to_array("features"))
    assert_same_rows(
        encoding.assemble_features(counters).drop("feature_count"), expected
    )


def test_silhouette_matches_clustering_evaluator(counters, vectors):
    clustered_df = kmeans.kmeans_anomalies(
        counters, KMeansParams(k_policy="silhouette")
    )
    expected = ClusteringEvaluator(predictionCol="cluster_id").evaluate(
        clustered_df.join(vectors, COUNTER_KEY)
    )
    assert clustered_df.first().silhouette == pytest.approx(expected, abs=1e-9)


def test_training_cost_is_comparable_to_mllib_kmeans(counters, vectors):
    training_cost = sum(
        kmeans_models.fit_kmeans_models(counters).first().squared_errors
    )
    assert (
        training_cost <= 1.05 * KMeans(k=20, seed=1).fit(vectors).summary.trainingCost
    )


@pytest.mark.parametrize("clusters", [17, 18, 19, 20])
def test_size_threshold_matches_approximate_lower_quartile(spark, clusters):
    sizes_df = spark.range(1, clusters + 1, numPartitions=1)
    (expected,) = sizes_df.approxQuantile("id", [0.25], 0.05)
    threshold_df = sizes_df.agg(
        kmeans.size_threshold(F.collect_list("id"), kmeans.DEFAULTS)
    )
    assert threshold_df.first()[0] == expected
