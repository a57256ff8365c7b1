import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tickloom.operators.skew import BROADCAST_BYTES_SETTING, HOT_ROWS_SETTING
from tickloom.session import build_session

# Force the large-scale code paths on small test data: split hot keys and disable whole-table broadcasts.
_LARGE_SCALE_CONF = {
    HOT_ROWS_SETTING: "100",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone or on Arrow batch boundaries.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    session = build_session("local[8]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_capture() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_capture() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_capture(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_captures(
        tmp_path_factory.mktemp("odd"), **made_up.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_capture(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_captures(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets Spark config for one test. Keys are unset on teardown, not restored."""
    conf_keys = []

    def set_conf(key: str, value: object) -> None:
        conf_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in conf_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(setting: Callable[[str, object], None]) -> None:
    for key, value in _LARGE_SCALE_CONF.items():
        setting(key, value)


@pytest.fixture(scope="session")
def spark_as_if_huge(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in _LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return session
