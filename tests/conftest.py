import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pagelake.jobs import JOBS
from pagelake.session import build_session
from tests.support.awkward_site import write_edge_case_site
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "pagelake tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_site(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over the sample site, a small edge-case site (ties and nulls) and empty input."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Yield a function that returns the named job's output schema and rows for ``data_dir``.

    On small data, single-threaded query planning dominates the runtime, so the jobs given by the
    ``name`` parameter of the module's selected tests run concurrently.
    """

    def run_job(name):
        result = JOBS[name](spark, data_dir)
        return result.schema, result.collect()

    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    job_names = dict.fromkeys(test.callspec.params["name"] for test in module_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {name: pool.submit(run_job, name) for name in job_names}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
