import os

import pytest

from haulbook.session import session_builder
from tests.crafted import random_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks, as on a cluster. Use a time zone with DST to expose any accidental dependence on it.
    session = (
        session_builder()
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        # The optimising JIT, class isolation and call-site tracking are not worth their overhead on thousands of tiny jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the root directory of the sample tables for all scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return a directory of realistic input tables."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def crafted(tmp_path_factory):
    """Return a directory of small synthetic input tables with many edge cases."""
    return write_tables(tmp_path_factory.mktemp("crafted"), **random_tables(seed=1))


@pytest.fixture(scope="session", params=["sample", "crafted"])
def tables(request):
    """Parametrize a test over the ``sample`` and ``crafted`` directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config, and restore the original values after the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
