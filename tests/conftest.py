import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir
from functools import cache, partial
from pathlib import Path

import pytest

from clearshelf import build_session
from clearshelf.jobs import JOBS
from tests import awkward
from tests.support import Dataset, JobResult, get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Mimic a cluster: retry failed tasks and start workers outside the directory containing the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> Dataset:
    """Return a realistic synthetic dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Dataset:
    """Return a small dataset consisting almost entirely of edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **awkward.tables())


@pytest.fixture(scope="session", params=["sample", "odd"])
def data(request) -> Dataset:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run_ahead(spark):
    """Provide a function that submits a job in the background, once per folder, and returns its future.

    On small tables, Spark planning and scheduling dominate the runtime, so several jobs can run concurrently.
    """

    def run_job(name: str, folder: str) -> JobResult:
        df = JOBS[name](spark.newSession(), folder)
        return JobResult(get_physical_plan(df), df.toArrow())

    pool = ThreadPoolExecutor(4)
    yield cache(partial(pool.submit, run_job))
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_of(request, run_ahead):
    """Provide a function that returns the named job's result for a dataset.

    Calling it also submits the jobs for the test's other parametrized cases.
    """
    test_cases = [
        item for item in request.session.items if item.function is request.function
    ]

    def get_result(name: str, dataset: Dataset) -> JobResult:
        for item in test_cases:
            run_ahead(item.callspec.params["name"], dataset.folder)
        return run_ahead(name, dataset.folder).result()

    return get_result
