"""Shared Spark session and data fixtures. ``TEST_DATA_DIR`` points to the sample data directory."""

import os
from pathlib import Path

import pytest

from staylens.models import boosting
from staylens.session import build_session
from staylens.sources.store import Store
from staylens.sources.tables import Tables
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def make_dir(small_dir, tmp_path_factory):
    """Return a factory that builds a data directory from the small sample with table overrides."""
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("data"), small_dir, tables
    )


@pytest.fixture(scope="session")
def awkward_dir(small_dir, make_dir) -> str:
    """Return a data directory containing the small sample plus hand-written edge-case rows."""
    return make_dir(**awkward.build_edge_case_tables(small_dir))


@pytest.fixture(scope="session")
def rules(spark, small_dir):
    return Tables(spark, small_dir).rules


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "work"))


@pytest.fixture
def few_rounds(monkeypatch):
    """Reduce the boosting rounds for state persistence tests that don't assert on the trees."""
    monkeypatch.setattr(boosting, "ROUNDS", 4)
