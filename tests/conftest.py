import os

import pytest

from cartlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a non-UTC time zone, since results must not depend on that setting."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "cartlake-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
