import os
from pathlib import Path

import pytest

from closebook.operators.lookup import BROADCAST_LIMIT_SETTING
from closebook.plans.warehouse import Warehouse
from closebook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone far from UTC and with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """Return a session with size-based broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
