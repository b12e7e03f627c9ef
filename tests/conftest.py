import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from gridtide.operators.layout import TASK_ROWS_SETTING
from gridtide.session import build_session
from gridtide.sources.tables import SCHEMAS
from tests import awkward_tables
from tests.support import write_table

# Low enough that most series exceed the per-task row limit and are split into multiple blocks.
TINY_TASK_ROWS = 30
MAX_CONCURRENT_JOBS = 4


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR to run the jobs on",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST and a half-hour offset to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given(request) -> str:
    """Return the directory of the provided input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small edge-case tables and return their directory."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write empty tables and return their directory."""
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(tables_dir, name, [])
    return str(tables_dir)


@pytest.fixture(params=["given", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tiny_tasks(spark):
    """Return a session that forces jobs to use their query plans for series too long for a single task."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, TINY_TASK_ROWS)
    return session


@pytest.fixture(scope="session")
def background(spark):
    """Yield a function that submits a job once per session and directory and returns a future of its Arrow table."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield cache(
            lambda job, session, tables_dir: pool.submit(
                lambda: job(session, tables_dir).toArrow()
            )
        )
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_of(request, background):
    """Return a function that submits all jobs of a test parametrized by `job` and waits for the requested result.

    On small tables query planning dominates the runtime, so running jobs concurrently speeds up the suite considerably.
    """
    cases = [
        item for item in request.session.items if item.function is request.function
    ]

    def wait_for_result(job, spark, tables_dir):
        for case in cases:
            background(case.callspec.params["job"], spark, tables_dir)
        return background(job, spark, tables_dir).result()

    return wait_for_result
