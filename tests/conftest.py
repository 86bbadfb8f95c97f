import os
from pathlib import Path

import pytest

from lendgauge.distributed import joins, staging
from lendgauge.session import get_session
from tests.tables import generate_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log"
            " -XX:ReservedCodeCacheSize=512m",
            # Most jobs run on several datasets; a larger codegen cache avoids recompiling for each.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data():
    """A data folder with about 2,000 loans."""
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    """A data folder with about 20,000 loans."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    """A data folder with edge-case values, ties and hot keys, in several files per table."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), files=3, **generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """A data folder in which all tables except the config tables are empty."""
    config_tables = ("slicer_selections", "stress_scenarios", "column_rules")
    tables = {
        name: rows if name in config_tables else []
        for name, rows in generate_dirty_tables(seed=7).items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(monkeypatch, set_conf):
    """Force large-table code paths on small data: many range partitions, salting, no broadcast."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
