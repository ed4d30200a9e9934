"""Shared fixtures for the Spark session, sample tables and an empty warehouse."""

import os
from pathlib import Path

import pytest

from stocktide.operators.slicing import SLICE_ROWS_SETTING
from stocktide.session import session_builder
from stocktide.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_inputs
from tests.rows import write_inputs


def get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the session time zone, so use one with a DST transition in March.
    session = (
        session_builder("stocktide-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark configuration for the duration of one test."""
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def small_slices(settings):
    """Treat any key with more than 60 rows as a hot key."""
    settings(SLICE_ROWS_SETTING, 60)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))
