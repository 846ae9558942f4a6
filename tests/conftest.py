from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.rough_exports import write_dirty_exports
from tideline.operators.joins import BROADCAST_SETTING
from tideline.session import build_session, unique_suffix
from tideline.sinks.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tideline-tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir}",
            # Use a zone with daylight saving time to verify that results don't depend on it.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def exports() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_exports(exports, tmp_path_factory) -> str:
    """Create a copy of the exports with hot keys, extra nulls and shuffled rows."""
    return str(write_dirty_exports(Path(exports), tmp_path_factory.mktemp("rough")))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, f"test_{unique_suffix()}", str(tmp_path / "warehouse"))


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test once with broadcast joins enabled and once with shuffle joins forced."""
    if request.param == "shuffle":
        spark.conf.set(BROADCAST_SETTING, "-1")
    yield request.param
    spark.conf.unset(BROADCAST_SETTING)
