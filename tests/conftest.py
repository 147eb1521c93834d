"""Shared fixtures: a Spark session, the sample tables, and synthetic market data covering edge cases."""

from __future__ import annotations

import os

import pytest

from barloom import Market, Store, build_session
from tests.support import made_up


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Far from both UTC and exchange time, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    return made_up.write_edge_case_market(tmp_path_factory.mktemp("awkward"), small_dir)


@pytest.fixture
def market(spark, small_dir) -> Market:
    return Market(spark, small_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "out put"))
