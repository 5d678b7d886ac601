"""Shared fixtures. ``TEST_DATA_DIR`` is the directory containing the sf0.001, sf0.01 and sf0.1 sample tables."""

import os

import pytest

from jetsieve.core.session import session_builder
from tests.support import session_setting

BUILT, EMPTY = "built", "empty"
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"{BUILT},sf0.001",
        help=f"inputs for the tests that take any: {BUILT}, {EMPTY} or folders in TEST_DATA_DIR, comma-separated",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("jetsieve tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # The suite runs thousands of tiny jobs, which don't benefit from the C2 JIT compiler or large memory pages.
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .config("spark.buffer.pageSize", "1m")
        # Use a large UTC offset to verify that results don't depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def data_dir(request):
    if request.param in (BUILT, EMPTY):
        return request.getfixturevalue(f"{request.param}_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as they would at scale."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield
