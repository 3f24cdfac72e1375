import os
from pathlib import Path

import pytest

from kerbside.runtime import build_session
from kerbside.sources.tables import SCHEMAS
from tests.made_up_tables import TABLE_GENERATORS, to_arrow_table, write_dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST exposes any step that treats wall-clock times as instants.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    """Path to a dataset with a few hundred accidents."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    """Path to a dataset with a few thousand accidents, enough to evaluate a model."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(small, tmp_path_factory) -> str:
    """Path to a synthetic dataset with nulls, duplicates, extreme values and malformed text."""
    tables = {generator.__name__: generator() for generator in TABLE_GENERATORS}
    return write_dataset(tmp_path_factory.mktemp("awkward"), small, **tables)


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory) -> str:
    """Path to a dataset in which only the lookup and model tables are populated."""
    tables = {generator.__name__: [] for generator in TABLE_GENERATORS}
    return write_dataset(tmp_path_factory.mktemp("empty"), small, **tables)


@pytest.fixture
def table(spark, small):
    """Factory that builds a DataFrame from dicts using the named input table's schema."""
    return lambda name, rows: spark.createDataFrame(
        to_arrow_table(small, name, rows), SCHEMAS[name]
    )
