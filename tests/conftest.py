"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from dockpulse.session import build_session
from dockpulse.sources.tables import create_literal_df
from dockpulse.sources.workspace import Workspace
from tests.helpers import (
    DST_TIMEZONE_CONF,
    paths_for_huge_tables,
    spark_settings,
    write_table,
)
from tests.odd_rows import make_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small_data(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables().items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture
def make_data(tmp_path):
    """Return a function that writes tables from lists of dicts, appending a file on each call."""

    def write_tables(**tables):
        for name, rows in tables.items():
            write_table(tmp_path / "data", name, rows)
        return str(tmp_path / "data")

    return write_tables


@pytest.fixture
def frame(spark):
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def workspace(spark, out_dir):
    return Workspace(spark, out_dir)


@pytest.fixture
def as_if_huge(spark):
    with paths_for_huge_tables(spark):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def daylight_saving_zone(spark):
    with spark_settings(spark, DST_TIMEZONE_CONF):
        yield
