"""Shared fixtures for the Spark session and test tables.

`TEST_DATA_DIR` must point to the directory containing the `sf0.001`, `sf0.01` and `sf0.1` samples.
"""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from pitchwork.session import build_session
from pitchwork.sources.raw import SCHEMAS
from tests.rough_tables import write_dirty_copy


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="folder in TEST_DATA_DIR to run jobs on"
    )


def pytest_collection_modifyitems(items):
    """Run tests that wait for a job last, so the background jobs overlap with the other tests."""
    items.sort(key=waits_for_a_job)


def waits_for_a_job(item):
    return {"job", "result_of"} <= inspect.signature(item.function).parameters.keys()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, samples, tmp_path_factory):
    """Return a directory of sample tables with nulls, duplicates and edge-case rows added."""
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_copy(samples / request.config.getoption("--tables", "sf0.01"), folder)
    return str(folder)


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="session", autouse=True)
def jobs_start_early(request):
    """Start any background jobs that later tests need, provided `TEST_DATA_DIR` is set."""
    if "TEST_DATA_DIR" in os.environ and any(
        map(waits_for_a_job, request.session.items)
    ):
        request.getfixturevalue("result_of")


@pytest.fixture(scope="session")
def result_of(request, spark, data_dir):
    """Run the tests' `job` parameters concurrently on `data_dir` and yield a cached result lookup."""
    pool, futures = ThreadPoolExecutor(4), {}

    def submit_job(job):
        if job not in futures:
            futures[job] = pool.submit(lambda: job(spark, data_dir).toArrow())
        return futures[job]

    for item in filter(waits_for_a_job, request.session.items):
        submit_job(item.callspec.params["job"])
    yield lambda job: submit_job(job).result()
    pool.shutdown(cancel_futures=True)
