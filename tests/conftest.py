import os
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import write_snapshot
from tradelake.session import session_builder
from tradelake.sources.lake import Lake
from tradelake.sources.landing import LandingFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = session_builder().master("local[*]").config(map=spark_conf).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing to keep all shuffle partitions, including empty ones, as in a large job."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def landing_path(tmp_path):
    path = tmp_path / "landing"
    path.mkdir()
    return path


@pytest.fixture
def landing(spark, landing_path):
    return LandingFolder(spark, landing_path)
