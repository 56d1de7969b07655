import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding sf0.001, sf0.01 and sf0.1; there is deliberately no default.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tillflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.tillflow.lake.root", os.path.join(scratch, "lake"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def sf001():
    return data_dir("sf0.01")


@pytest.fixture
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture
def odd():
    path = os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the test data")
    return path
