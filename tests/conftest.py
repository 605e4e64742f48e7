"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os

import pytest

from riskframe import workspace
from riskframe.neighbours import cells, index
from riskframe.operators import joins, quantiles, range_join
from riskframe.session import build_session
from riskframe.sources import stored
from riskframe.sources.tables import RECORDS
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseTransparentHugePages",
    }
    session = build_session("riskframe-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def records(spark, small_dir):
    return RECORDS.read(spark, small_dir)


@pytest.fixture(scope="session")
def odd_tables():
    return made_up.generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: workspace.create_local_dataframe(spark, rows, schema)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower the size thresholds so a few hundred rows exercise the large-scale code paths."""
    for module, threshold_name, value in [
        (workspace, "SMALL_TABLE_ROWS", 12),
        (joins, "HOT_KEY_ROWS", 4),
        (quantiles, "FINAL_BAND_VALUES", 2),
        (index, "UNDIVIDED_DONORS", 0),
        (index, "CELL_DONORS", 24),
        (index, "REQUESTS_PER_TASK", 40),
        (cells, "ROUTED_PER_TASK", 200),
        (range_join, "MAX_TESTED_PAIRS", 6),
        (stored, "MAX_FILTER_KEYS", 2),
    ]:
        monkeypatch.setattr(module, threshold_name, value)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in spark_conf.items():
        spark.conf.set(name, value)
    yield
    for name in spark_conf:
        spark.conf.unset(name)
