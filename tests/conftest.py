import os
from pathlib import Path

import pytest

from returnrisk.session import build_session, temporary_settings
from tests import made_up
from tests.support import TINY_TASK_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a DST time zone, since results must be time zone independent."""
    session = build_session(
        "returnrisk-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Write small edge-case tables with ties, boundary gaps, duplicates and nulls."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def learnable_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("learnable")
    return made_up.write_tables(tables_dir, feature_rows=made_up.make_learnable_rows())


@pytest.fixture
def tiny_tasks(spark):
    with temporary_settings(spark, TINY_TASK_SETTINGS):
        yield


@pytest.fixture(params=["whole_groups", "sliced_groups"])
def both_group_sizes(request):
    if request.param == "sliced_groups":
        request.getfixturevalue("tiny_tasks")
