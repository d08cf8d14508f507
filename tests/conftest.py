"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from lyricmill.operators import joins
from lyricmill.session import create_session
from tests.awkward import build_edge_case_tables as awkward_tables
from tests.support import Warehouse, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Prevent Python workers from importing from the working directory, as on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.driver.memory": "6g",
        # The tables are tiny, so full JIT optimisation would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and AQE partition coalescing to mimic large-table join plans."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with session_settings(spark, spark_conf):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> Warehouse:
    """Provide the sample tables, which contain about 800 songs."""
    return Warehouse(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Warehouse:
    """Provide small tables of edge-case rows."""
    return Warehouse.create(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Warehouse:
    """Provide a warehouse in which every table is empty."""
    return Warehouse.create(tmp_path_factory.mktemp("empty"))
