"""Shared fixtures: the Spark session, test data directories under TEST_DATA_DIR, and results of long-running jobs.

On tables this small a job uses only a few cores, so long-running jobs start in the background at the beginning of
the test run and their tests wait for the results. Each kind of job gets its own session and configuration. Tests
must not patch the package in a way that changes a result.
"""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession
from lendrank.queries.catalog import get_all_queries
from lendrank.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_DATA_CONFS, SqlResults, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            # On tables this small the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A time zone with DST exposes any step that applies the session time zone to TIMESTAMP_NTZ values.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> str:
    """Root directory of the test tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(tables_dir: str) -> str:
    """Tables for 50 customers."""
    return f"{tables_dir}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(tables_dir: str) -> str:
    """Tables for 500 customers."""
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def medium_dir(tables_dir: str) -> str:
    """Tables for 5,000 customers."""
    return f"{tables_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The tiny tables with nulls, duplicates, customer key skew and edge cases added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def small_sql(small_dir: str) -> SqlResults:
    return SqlResults(small_dir)


@pytest.fixture(params=["as_small", "as_if_large"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: once with small-table query plans and once with large-table query plans."""
    with configured(spark, LARGE_DATA_CONFS if request.param == "as_if_large" else {}):
        yield


@pytest.fixture(scope="session", autouse=True)
def head_start(request: pytest.FixtureRequest) -> None:
    """Start the background jobs that the selected tests depend on."""
    for fixture_name in ("retraining", "ordinary_results", "awkward_results"):
        if any(fixture_name in item.fixturenames for item in request.session.items):
            request.getfixturevalue(fixture_name)


@pytest.fixture(scope="session")
def background(spark: SparkSession) -> Iterator[ThreadPoolExecutor]:
    """Thread pool for background jobs, shut down before the Spark session stops."""
    pool = ThreadPoolExecutor(4)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def ordinary_results(request, spark, background, small_dir) -> dict[str, Future]:
    """Result futures for the queries under test, run on the small tables."""
    return _submit_queries(request, background, spark.newSession(), small_dir)


@pytest.fixture(scope="session")
def awkward_results(request, spark, background, awkward_dir) -> dict[str, Future]:
    """Result futures for the queries under test, run on the edge-case tables with large-table query plans."""
    session = spark.newSession()
    for key, value in LARGE_DATA_CONFS.items():
        session.conf.set(key, value)
    return _submit_queries(request, background, session, awkward_dir)


def _submit_queries(
    request, pool: ThreadPoolExecutor, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [item.callspec.params["query_name"] for item in dependent_tests]
    return {
        name: pool.submit(
            lambda query: query(spark, data_dir).toArrow(), get_all_queries()[name]
        )
        for name in query_names
    }
