"""Shared pytest fixtures for the Spark session, test exports and store."""

import pytest

from crossfoot.session import get_session
from crossfoot.sources.store import Store
from tests.awkward_ledger import TABLES
from tests.support import get_sample_export_dir, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[4]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone far from UTC to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    return get_sample_export_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("awkward"), **TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
