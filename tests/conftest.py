"""Shared fixtures: a single Spark session and the input data directories."""

import os

import pytest

from tests.awkward_tables import write_edge_case_tables
from tickloom.operators.keyed import BROADCAST_ROWS_SETTING
from tickloom.operators.pieces import CHUNK_ROWS_SETTING
from tickloom.plans.tracking.registry import ModelRegistry
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tickloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Performance only: reduce overhead across thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that sets Spark config values for the duration of one test."""
    conf_keys = []

    def set_conf(name, value):
        conf_keys.append(name)
        spark.conf.set(name, str(value))

    yield set_conf
    for name in conf_keys:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(spark, output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, setting):
    """Return the sample or edge-case directory, forcing large-table code paths for the latter."""
    if request.param == "awkward":
        setting(CHUNK_ROWS_SETTING, 40)
        setting(BROADCAST_ROWS_SETTING, 2)
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path / "registry"))
