import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("reelmetrics-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelmetrics-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(TEST_DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(TEST_DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(TEST_DATA_DIR, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows data folder")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="reelmetrics-test-")
