import os

import pytest
from pyspark.sql import SparkSession

from callgauge.operators.lookup import BROADCAST_BYTES_KEY
from callgauge.session import default_settings
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("callgauge tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "2")
        # A fractional-hour UTC offset and a March DST change expose any time zone dependence.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic tables with about 25,000 archived calls."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with ties, duplicates, boundary timestamps and corrupt records."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def no_broadcast(spark):
    """Disable size-based broadcast joins by treating every table as too large."""
    settings = {BROADCAST_BYTES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with default_settings(spark, settings):
        yield
