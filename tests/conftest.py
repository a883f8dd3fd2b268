import os
from contextlib import contextmanager

import pytest

from leadledger.session import build_session
from leadledger.settings import JOIN_BAND_ROWS, TASK_EDGES, WINDOW_GROUP_ROWS
from tests import odd_tables
from tests.support import load_tables, create_duckdb_views, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.log.level": "ERROR",
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the smallest sample dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def large_sample_dir():
    """Directory of a sample dataset large enough to measure the accuracy of estimates and models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def tables(sample_dir):
    """Sample rows combined with generated edge-case rows, keyed by table name."""
    edge_case_tables = odd_tables.generate_tables(seed=7)
    return {
        name: rows + edge_case_tables[name]
        for name, rows in load_tables(sample_dir).items()
    }


@pytest.fixture(scope="session")
def data_dir(tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def duck(data_dir):
    return create_duckdb_views(data_dir)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def tight_limits(settings):
    """Lower the size thresholds so that a few rows trigger the code paths for very large groups."""
    with settings(
        {
            JOIN_BAND_ROWS.setting: 2,
            WINDOW_GROUP_ROWS.setting: 2,
            TASK_EDGES.setting: 40,
        }
    ):
        yield


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing so that small groups span multiple shuffle partitions."""
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield
