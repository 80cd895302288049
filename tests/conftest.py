import os
from pathlib import Path

import pytest

from fleetlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving to catch expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(temp_dir / "workspace"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("fleetlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(sample_folder):
    return str(sample_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(sample_folder):
    return str(sample_folder / "sf0.01")
