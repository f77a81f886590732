import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plotwise-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="plotwise-test-out-")
