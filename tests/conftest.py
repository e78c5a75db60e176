"""Shared fixtures for the Spark session and input datasets."""

import os

import pytest

from tallywatch.plans import forest, kmeans
from tallywatch.session import session_builder
from tests.support import brute_force, hostile_tables
from tests.support.building import write_tables
from tests.support.comparing import group_by_series


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST to expose time zone dependencies."""
    session = (
        session_builder("tallywatch-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # These two settings let the many similar query plans in the tests reuse generated code.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(scale_factor):
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    """Return the smallest sample dataset's directory, for row-by-row checks in Python."""
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    """Return the medium sample dataset's directory."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    """Write small edge-case tables with ties, extreme values, nulls and unusual strings."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **hostile_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["small_dir", "hostile_dir"])
def data_dir(request):
    """Parametrize over the datasets that are small enough for brute-force checks."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def stored(data_dir):
    """Load the non-null counters in ``data_dir``, keyed by series and date."""
    return brute_force.load_counters(data_dir)


@pytest.fixture(scope="session")
def forest_days(spark, data_dir):
    """Return the forest detector's results for ``data_dir``, grouped by series."""
    return group_by_series(forest.forest_anomalies(spark, data_dir))


@pytest.fixture(scope="session")
def kmeans_days(spark, data_dir):
    """Return the k-means detector's results for ``data_dir``, grouped by series."""
    return group_by_series(kmeans.kmeans_anomalies(spark, data_dir))


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
