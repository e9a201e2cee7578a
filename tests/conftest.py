"""Fixtures shared by all tests."""

import os
from pathlib import Path
from unittest import mock

import pytest

from signfold.plans.limits import TASK_ROWS_SETTING
from signfold.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "signfold-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # On tiny tables, the optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to check that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def tiny_tasks(spark):
    """Lower the task row limit so small inputs exercise salting, blocking and multi-step paths."""
    with settings(spark, {TASK_ROWS_SETTING: "20"}):
        yield


@pytest.fixture
def several_parts(tiny_tasks):
    """Extend `tiny_tasks` to force bucketing of resident tables, even for small inputs."""
    with mock.patch("signfold.plans.resident.resident_parts", return_value=3):
        yield
