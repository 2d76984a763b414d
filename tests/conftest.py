import os
from pathlib import Path

import pytest

from chronomart import Warehouse, local_session
from tests.hostile import write_edge_case_tables
from tests.support import LOW_SKEW_THRESHOLDS_CONF, settings


@pytest.fixture(scope="session", autouse=True)
def spark():
    """Create a Spark session in an unusual time zone, which must not affect any result."""
    session = local_session(
        cores=min(os.cpu_count(), 8),
        memory="6g",
        settings={
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("hostile"), seed=1)


@pytest.fixture
def hot(spark):
    """Lower the skew thresholds so that even tiny groups exercise the skew-handling plans."""
    with settings(spark, LOW_SKEW_THRESHOLDS_CONF):
        yield


@pytest.fixture(params=["plain", "hot"])
def either_plan(spark, request):
    with settings(spark, LOW_SKEW_THRESHOLDS_CONF if request.param == "hot" else {}):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")
