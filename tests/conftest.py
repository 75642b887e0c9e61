from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dimledger import VersionedTable, build_session
from tests import awkward
from tests.helpers import LARGE_SCALE_CONF, configured


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Thousands of tiny queries run faster without the JVM's optimising compiler.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    os.environ.setdefault("JAVA_TOOL_OPTIONS", jvm_options)
    session = build_session(
        "dimledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            # A time zone with daylight saving exposes unintended conversions of local timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            # Limit the Spark UI history, or thousands of queries would fill the heap.
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "10",
            "spark.ui.retainedStages": "10",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory of the sample warehouses ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return awkward.write_warehouse(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["small", "huge"])
def either_route(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: on the code paths for small tables and on those for large, skewed ones."""
    with configured(spark, LARGE_SCALE_CONF if request.param == "huge" else {}):
        yield


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "table"))
