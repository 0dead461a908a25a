import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sensorframe.session import MAX_GROUP_ROWS, WHOLE_FILE_BYTES, start_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, so fast JIT compilation matters more than fully optimized code.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """A session that forces large-data code paths: group splitting, chunked file reads and no auto broadcast joins."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "17")
    session.conf.set(WHOLE_FILE_BYTES, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_sample_study_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_study() -> str:
    return get_sample_study_path("sf0.001")


@pytest.fixture(scope="session")
def real_study() -> str:
    return get_sample_study_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_study(tmp_path_factory: pytest.TempPathFactory, small_study: str) -> str:
    return awkward.write_study(
        tmp_path_factory.mktemp("awkward"), small_study, awkward.rows()
    )


@pytest.fixture(scope="session")
def empty_study(tmp_path_factory: pytest.TempPathFactory, small_study: str) -> str:
    return awkward.write_study(tmp_path_factory.mktemp("empty"), small_study, {})
