"""Shared fixtures for Spark sessions, data directories and warehouses."""

import os
from unittest.mock import patch

import pytest

from tallyhouse.session import start_session
from tallyhouse.storage import files
from tallyhouse.storage.warehouse import Warehouse
from tests import awkward
from tests.failures import create_text_or_crash

# The tests run thousands of jobs on a few rows each, so startup overhead dominates the runtime.
SMALL_JOB_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Force large-table query plans on small tables, in a time zone with a DST transition within the test data.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    session = start_session("local[*]", SMALL_JOB_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled."""
    session = spark.newSession()
    for name, value in CLUSTER_LIKE_CONF.items():
        session.conf.set(name, value)
    return session


class DataDirResolver(dict):
    """Resolve external sample datasets lazily, so only the tests that use them require ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return data directories by name: the external samples, an edge-case dataset and an empty dataset."""
    tables = awkward.generate_tables()
    return DataDirResolver(
        awkward=awkward.write(tables, tmp_path_factory.mktemp("awkward")),
        empty=awkward.write(
            dict.fromkeys(tables, []), tmp_path_factory.mktemp("empty")
        ),
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="session", autouse=True)
def crashable_writes():
    with patch.object(files, "create_text", create_text_or_crash):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
