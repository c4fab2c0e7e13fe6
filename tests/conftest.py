"""Shared fixtures for the Spark session and source table directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from tests import made_up
from vitalmatch.plans.run import LinkageRun
from vitalmatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    overridden_keys = set()

    def set_conf(overrides):
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, settings, request):
    """Spark session parametrized with ANSI mode enabled and disabled."""
    settings({"spark.sql.ansi.enabled": request.param})
    return spark


@pytest.fixture(scope="module")
def run_job(spark, request):
    """Provide a function that runs a job on a data directory and returns its dtypes and rows.

    Query planning dominates the runtime of small jobs, so the first call runs the jobs for all of
    the test's selected cases concurrently and caches the results.
    """
    futures = {}

    def collect_job(job, data_dir):
        result = job(spark, data_dir)
        return result.dtypes, result.collect()

    def get_result(test_func, job, data_dir):
        if (job, data_dir) not in futures:
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            with ThreadPoolExecutor(max_workers=4) as pool:
                for case_job in (case.callspec.params["job"] for case in cases):
                    futures[case_job, data_dir] = pool.submit(
                        collect_job, case_job, data_dir
                    )
        return futures[job, data_dir].result()

    return get_result


@pytest.fixture
def job_on(run_job, request, job):
    """Bind ``run_job`` to the current test and its ``job``, so it only takes a data directory."""
    return partial(run_job, request.function, job)


def _test_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of realistic tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to realistic source tables with about 12,000 patient rows."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    """Path to realistic source tables with about 1,200 patient rows."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small edge-case tables: nulls, blanks, exact and near duplicates, and shared keys."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to empty source tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward_run(spark, awkward) -> LinkageRun:
    return LinkageRun(spark, awkward)
