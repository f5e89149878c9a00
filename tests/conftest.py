import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import force_large_data_paths, write_parquet_table
from yearbook.session import build_session
from yearbook.sources.scratch import CHECKPOINT_DIR
from yearbook.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_parquet_table(directory / f"{table}.parquet", table, [])
    return str(directory)


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test on both the default and large-data code paths of the operators."""
    with force_large_data_paths(spark) if request.param == "large" else nullcontext():
        yield


@pytest.fixture(scope="session")
def data_dirs(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def job_runs(request, spark, data_dirs):
    """Run the jobs needed by a module's tests concurrently, since a small job leaves most cores idle.

    Jobs on the edge-case ("odd") tables use their large-data code paths.
    """
    tests = [
        item
        for item in request.session.items
        if item.path == request.path and "result" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (test.callspec.params["job"], test.callspec.params["tables"]) for test in tests
    )

    def run_job(job, tables):
        session = spark.newSession()
        with force_large_data_paths(session) if tables == "odd" else nullcontext():
            return job(session, data_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs, job, tables):
    """Return the job's output as an Arrow table, for tests decorated with `support.parametrize_jobs`."""
    return job_runs[job, tables].result()


@pytest.fixture
def data_dir(data_dirs, tables):
    return data_dirs[tables]
