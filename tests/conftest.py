"""Shared fixtures for the Spark session, test datasets and query results."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from gleanery.plans import get_all_queries
from gleanery.session import start_session
from gleanery.sources.parquet import ParquetStore
from tests import awkward
from tests.support import ParquetTables

TEST_SPARK_CONF = {
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "3",
    # An unusual UTC offset exposes any result that depends on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    # Disable codegen: on tables this small, compilation takes far longer than execution.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.01",
        help="comma-separated sets of tables to check the queries on: awkward, empty or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize("dataset", metafunc.config.getoption("tables").split(","))


@pytest.fixture(scope="session")
def spark():
    session = start_session("local[4]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for one test, and restore them on teardown."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def generated_code(configure):
    """Enable codegen for one test to match how it would run on a cluster."""
    configure(
        {
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.factoryMode": "FALLBACK",
        }
    )


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, tmp_path / "store")


@pytest.fixture(params=["store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def open_tables(tmp_path_factory):
    @cache
    def open_dataset(dataset):
        builtin_datasets = {
            "awkward": awkward.build_all_tables(),
            "empty": dict.fromkeys(awkward.build_all_tables(), []),
        }
        if dataset in builtin_datasets:
            return ParquetTables(
                awkward.write_tables(
                    tmp_path_factory.mktemp(dataset), builtin_datasets[dataset]
                )
            )
        return ParquetTables(Path(os.environ["TEST_DATA_DIR"], dataset))

    return open_dataset


@pytest.fixture
def tables(open_tables, dataset):
    return open_tables(dataset)


@pytest.fixture(scope="session")
def awkward_tables(open_tables):
    return open_tables("awkward")


@pytest.fixture(scope="session")
def finished_queries(request, spark, open_tables):
    """Run the queries for all selected tests concurrently, since a single query leaves most cores idle."""
    queries = get_all_queries()
    cases = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]

    def run_query(query, folder):
        return queries[query](spark, folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        unique_cases = dict.fromkeys((case["query"], case["dataset"]) for case in cases)
        return {
            (query, dataset): pool.submit(run_query, query, open_tables(dataset).folder)
            for query, dataset in unique_cases
        }


@pytest.fixture
def result(finished_queries, query, dataset):
    """Return the result of the test's ``query`` on its ``dataset`` as an Arrow table."""
    return finished_queries[query, dataset].result()
