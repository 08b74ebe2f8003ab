import os
from pathlib import Path

import pytest

from lapwise.session import build_session
from tests.support.tables import make_dirty_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    """The small dataset with nulls in all nullable columns, duplicates, and skew (one name on a third of results)."""
    return write_tables(
        tmp_path_factory.mktemp("rough"), **make_dirty_tables(small_dir)
    )


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes input tables and returns their directory. Each call adds one file per table."""
    return lambda **rows_by_table: write_tables(tmp_path / "input", **rows_by_table)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "output")
