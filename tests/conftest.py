import os
from pathlib import Path

import pytest

from isotherm.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SHARD_SETTING
from isotherm.session import get_or_create_session
from tests import networks
from tests.support import settings, write_network


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving, so that tests catch time-zone-dependent results."""
    options = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "Europe/Stockholm",
    }
    session = get_or_create_session("isotherm tests", cores=4, settings=options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_network(
        tmp_path_factory.mktemp("awkward"), **networks.make_edge_case_network()
    )


@pytest.fixture(scope="session")
def hand_dir(tmp_path_factory):
    return write_network(
        tmp_path_factory.mktemp("hand"), **networks.make_sample_network()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_network(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins and treat every key with more than a few rows as skewed."""
    limits = {
        BROADCAST_LIMIT_SETTING: -1,
        ROWS_PER_SHARD_SETTING: 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield
