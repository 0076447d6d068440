"""Run the selected tests' jobs concurrently, since a single small job leaves most cores idle."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.awkward import write_tables
from tests.support.results import collect_rows


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    partitions = [{"topic": "accounts", "log_partition": 0}]
    return write_tables(tmp_path_factory.mktemp("empty"), broker_partitions=partitions)


@pytest.fixture(scope="package")
def started_jobs(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_job(test: pytest.Item) -> list[dict]:
        (job,) = test.get_closest_marker("job").args
        return collect_rows(job(spark, data_dirs[test.callspec.params["data_dir"]]))

    pool = ThreadPoolExecutor(5)
    tests = (test for test in request.session.items if test.get_closest_marker("job"))
    yield {test: pool.submit(run_job, test) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started_jobs, data_dir) -> list[dict]:
    """Return the output rows of the job in the test's ``job`` marker, run on ``data_dir``."""
    return started_jobs.pop(request.node).result()
