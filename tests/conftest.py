import os
import shutil
from pathlib import Path

import pytest

from aeromart.plans.load import load_star
from aeromart.session import build_session
from aeromart.sources.warehouse import Warehouse
from tests import sample
from tests.edge_data import write_edge_case_data

# Tests run many tiny queries, so they gain nothing from the JVM's optimising compiler.
TEST_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    """A local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session("local[*, 2]", TEST_SPARK_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to one year of flights with their lookup tables, corrections and messages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory) -> str:
    """Path to small edge-case versions of the flight tables in ``data_dir``."""
    output_dir = tmp_path_factory.mktemp("edge")
    write_edge_case_data(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def inputs(spark):
    """The thirteen sample flights and their lookup tables."""
    return sample.inputs(spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_star_folder(spark, inputs, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("star")
    load_star(Warehouse(spark, str(warehouse_dir)), inputs)
    return warehouse_dir


@pytest.fixture
def loaded_warehouse(spark, sample_star_folder, tmp_path):
    """A warehouse with an isolated copy of the sample star schema."""
    return Warehouse(
        spark, str(shutil.copytree(sample_star_folder, tmp_path / "loaded"))
    )
