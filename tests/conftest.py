import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from playlake import session

    s = (
        SparkSession.builder.master("local[4]")
        .appName("playlake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playlake-tests-"))
    session.configure(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "..", "odd") if not os.path.isdir(
        os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ) else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def tmp_folder():
    return tempfile.mkdtemp(prefix="playlake-test-")
