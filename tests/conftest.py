import os

import pytest

from hashmark.session import build_session, overridden
from hashmark.workspace import Workspace
from tests.sample_tables import edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Use four threads and retry a failed task once.
        "local[4, 2]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_large_table(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    with overridden(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def warehouse(workspace):
    return workspace.warehouse


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset with saved models and teams, but no games, players, listings or requests."""
    populated_tables = ("team_lookup", "model_runs", "model_versions")
    tables = {
        name: rows if name in populated_tables else []
        for name, rows in edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def no_models_dir(tmp_path_factory):
    """A dataset with registered model versions but no model runs."""
    return write_tables(
        tmp_path_factory.mktemp("no_models"), {**edge_case_tables(), "model_runs": []}
    )
