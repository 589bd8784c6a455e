"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from playstrata import build_session
from playstrata.plans.context import FRANCHISE_VARIABLE
from tests import edge_data
from tests.brute_force import GroundTruth
from tests.helpers import LARGE_DATA_CONFIG, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Some tests simulate executor loss far more often than it occurs on a real cluster.
            "spark.stage.maxConsecutiveAttempts": "50",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def usual_franchise():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(FRANCHISE_VARIABLE, edge_data.SERIES)
        yield


@pytest.fixture(scope="session")
def all_scales() -> Path:
    """Return the directory containing realistic datasets at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to run the tests on realistic tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(all_scales) -> str:
    """Return the path to a realistic dataset of about 700 players."""
    return str(all_scales / "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Return the path to a small dataset with nulls, duplicates, ties and malformed values."""
    return edge_data.write_all(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_large(spark):
    with changed_settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(scope="session", params=["awkward_data", "sample_data"])
def truth(request) -> GroundTruth:
    """Return the expected results for each dataset, computed by the reference implementation."""
    return GroundTruth(request.getfixturevalue(request.param))


@pytest.fixture(scope="session")
def awkward(awkward_data) -> GroundTruth:
    return GroundTruth(awkward_data)
