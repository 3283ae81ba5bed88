import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from turnwise import configure_session


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder
    if not SparkSession.getActiveSession():
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="turnwise-test-"))
    session = (
        builder.master("local[8]")
        .appName("turnwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure_session(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"
