"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from aislewise.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "aislewise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    """Root directory of the sample tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, ties and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the realistic sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def worker_pool():
    pool = ThreadPoolExecutor(max_workers=4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, worker_pool, job):
    """Run a function concurrently for all of a test's jobs and return the result for this `job`.

    On small tables, runtime is dominated by single-threaded query planning, so tests parametrized
    over all jobs run several at once. Each test case still gets its own job's result or exception.
    """
    pool, futures = worker_pool

    def run(func):
        if request.function not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            jobs = [case.callspec.params["job"] for case in cases]
            futures[request.function] = {
                case_job: pool.submit(func, case_job) for case_job in jobs
            }
        return futures[request.function][job].result()

    return run
