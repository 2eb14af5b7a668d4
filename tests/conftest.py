"""Shared fixtures for the Spark session and input tables."""

import os
from contextlib import contextmanager
from functools import cache, partial

import pytest

from shelfwise.session import build_session
from tests.support.job_runs import JobRuns
from tests.support.tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The test tables are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset so that tests fail if a date is derived in the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides session settings."""

    @contextmanager
    def override_settings(overrides: dict):
        original_values = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_settings


@pytest.fixture
def output(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrise a test over the sample feed and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def runs_over(spark):
    """Return a factory that caches one ``JobRuns`` per data directory across all tests."""
    return cache(partial(JobRuns, spark))


@pytest.fixture
def results(request, runs_over, data_dir) -> JobRuns:
    """Return the results of running the test module's ``JOBS`` on ``data_dir``."""
    return runs_over(data_dir).including(request.module.JOBS)


@pytest.fixture
def sample_results(request, runs_over, sample_dir) -> JobRuns:
    """Like ``results``, but for the sample feed only."""
    return runs_over(sample_dir).including(request.module.JOBS)


@pytest.fixture
def selected_names(request) -> list[str]:
    """Return the ``name`` parameter values selected for this test in the current pytest session."""
    return [
        test.callspec.params["name"]
        for test in request.session.items
        if test.function is request.function
    ]
