import os

import pytest

from terrasift.session import build_session
from terrasift.sizing import SINGLE_TASK_SETTING
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import session_settings


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("terrasift tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def learning_dir():
    """Return a sample data folder with enough habitable planets for model training."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def large_table_plans(spark):
    """Disable the size thresholds so that small tables use the salted and partitioned plans meant for large ones."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", SINGLE_TASK_SETTING: "-1"}
    ):
        yield
