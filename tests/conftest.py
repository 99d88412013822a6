import os

import pytest

from tabgrove import runtime
from tabgrove.operators import codebook, grouping
from tabgrove.session import get_local_session
from tests import awkward


def _get_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(cores=min(os.cpu_count(), 8))
    session.conf.set("spark.sql.shuffle.partitions", "4")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small tables through the large-table code paths: no broadcasts, and many partitions and chunks."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(grouping, "PIECE_ROWS", 7)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(codebook, "COMMON_VALUES", 2)
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small_dir():
    """Data directory with about 1,000 rows per table."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Data directory with about 10,000 rows per table, enough to measure model accuracy."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Data directory of edge cases: nulls, duplicates, ties and malformed values."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Data directory in which every table except `gain_scenarios` is empty."""
    tables = {
        name: rows if name == "gain_scenarios" else []
        for name, rows in awkward.tables().items()
    }
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), tables)
