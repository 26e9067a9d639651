import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables
from tillwright.session import build_session
from tillwright.sources.schemas import SCHEMAS
from tillwright.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # Generated code processes few rows in tests, so higher JIT tiers cost more than they save.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with a DST transition in the data's date range to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


class DataDirs(dict):
    """Map dataset names to input table directories, falling back to TEST_DATA_DIR for those not generated by tests."""

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"set TEST_DATA_DIR to the folder that holds the sample tables '{name}'",
                pytrace=False,
            )
        data_dir = Path(os.environ["TEST_DATA_DIR"]) / name
        if name == "odd" and not data_dir.exists():
            pytest.skip("the sample tables come without the optional folder 'odd'")
        return str(data_dir)


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    generated_dirs = {
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
        ),
    }
    return DataDirs(generated_dirs)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
