"""Shared fixtures: the Spark session, the input tables for query tests, and a cached query runner."""

import os
from concurrent.futures import ThreadPoolExecutor, wait
from functools import cache

import pytest

from readflow.cli import QUERIES
from readflow.queries.dataset import OUTPUT_SETTING, Dataset
from readflow.session import start_session
from readflow.sources.storage import Output
from tests.bruteforce.basics import Tables
from tests.support import Result
from tests.world import SyntheticDataset


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="test on this folder under TEST_DATA_DIR, such as sf0.01, not on the built world",
    )
    parser.addoption(
        "--world-seed",
        type=int,
        default=7,
        help="the seed of the world that the tests build",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = start_session("readflow-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def world(request, tmp_path_factory):
    dataset = SyntheticDataset(request.config.getoption("--world-seed", 7))
    dataset.tables = Tables(dataset.write(tmp_path_factory.mktemp("world")))
    return dataset


@pytest.fixture(scope="session")
def tables(request):
    name = request.config.getoption("--tables", None)
    return (
        Tables(os.path.join(os.environ["TEST_DATA_DIR"], name))
        if name
        else request.getfixturevalue("world").tables
    )


@pytest.fixture(scope="session")
def data(spark, tables):
    return Dataset(spark, tables.folder)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def run(spark, tables, tmp_path_factory, request):
    """Return a function that runs a query on the test tables and caches its rows and output directory."""
    output_root = tmp_path_factory.mktemp("outputs")
    session = spark.newSession()
    session.conf.set(OUTPUT_SETTING, str(output_root))

    @cache
    def run_once(query):
        return Result.of(
            query(session, tables.folder),
            Output(spark, f"{output_root}/{query.__name__}"),
        )

    # Query planning dominates runtime on tables this small, so warm the cache in parallel when many tests are selected.
    # Exceptions are not cached, so a failing query raises again in the test that uses it.
    if (
        sum("run" in item.fixturenames for item in request.session.items)
        > len(QUERIES) / 2
    ):
        Dataset(session, tables.folder).index()
        with ThreadPoolExecutor(5) as pool:
            wait([pool.submit(run_once, query) for query in QUERIES.values()])
    return run_once
