"""Shared SparkSession and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from presslake.operators.staging import CHECKPOINT_SETTING
from presslake.session import session_builder
from presslake.sinks.store import TableStore
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder("presslake-tests")
        .master("local[*]")
        # All tests share one JVM, which by default would retain the plans of 1,000 queries.
        .config("spark.driver.memory", "4g")
        .config("spark.sql.ui.retainedExecutions", "100")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list]:
    return made_up.make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory, awkward_tables) -> str:
    return made_up.write_dataset(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def learnable_data(spark, tmp_path_factory) -> str:
    return made_up.write_dataset(
        tmp_path_factory.mktemp("learnable"), made_up.make_learnable_tables()
    )


@pytest.fixture(params=["learnable_data", "small_data"])
def training_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return made_up.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
