"""Shared fixtures for the Spark session, lakehouse and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from cupel import Lakehouse, configure
from cupel.plans.event_index import BUCKETS_SETTING
from cupel.session import STARTUP_SETTINGS
from tests.odd_tables import write_edge_case_tables

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        .config(BUCKETS_SETTING, "4")
        .config("spark.driver.memory", "3g")
        # Test inputs are too small for full JIT optimization to be worth the compilation time.
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at three scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest, data_root: str, odd_dir: str) -> str:
    """Parametrize a test over the sample tables and the small edge-case tables."""
    return f"{data_root}/sf0.01" if request.param == "sample" else odd_dir


@pytest.fixture
def env() -> str:
    return f"test_{uuid4().hex[:12]}"


@pytest.fixture
def reopen(spark: SparkSession, tmp_path: Path, env: str):
    """Return a factory that opens the lakehouse with an empty catalog, simulating a restart."""

    def open_lakehouse() -> Lakehouse:
        for (database,) in spark.sql(f"SHOW DATABASES LIKE '*{env}*'").collect():
            for table in spark.catalog.listTables(database):
                object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
                spark.sql(f"DROP {object_type} {database}.{table.name}")
        return Lakehouse(spark, str(tmp_path / "lake"), env=env)

    return open_lakehouse


@pytest.fixture
def lake(reopen) -> Lakehouse:
    return reopen()


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder
