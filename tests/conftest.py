import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.helpers import duck_connection


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("salesmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.maxMetadataStringLength", "10000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_dir()}/odd"


@pytest.fixture(scope="session")
def duck_small(small_dir):
    return duck_connection(small_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)
