import os
from pathlib import Path

import pytest

from cardsift.plans.dataset import Workspace
from cardsift.session import build_session
from tests.support import FixtureTables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a DST transition within the test data; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("cardsift-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_root) -> FixtureTables:
    """Provide the standard tables and, if available, an edge-case variant with more nulls and duplicates."""
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("there is no odd copy of the tables")
    return FixtureTables(data_root / request.param)


@pytest.fixture(scope="session")
def large_tables(data_root) -> FixtureTables:
    """Provide tables with enough fraud cases to evaluate a model."""
    return FixtureTables(data_root / "sf0.1")


@pytest.fixture
def work(spark) -> Workspace:
    return Workspace(spark, "test")
