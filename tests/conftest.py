import os
from pathlib import Path

import pytest

from tests import shops
from tillroll import Shop, Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use one with daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tillroll tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return shops.write_source_tables(
        tmp_path_factory.mktemp("messy"), **shops.make_messy_tables()
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return shops.write_source_tables(
        tmp_path_factory.mktemp("example"), **shops.make_example_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shops.write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example(spark, example_dir):
    """Return the sales from the example dataset."""
    return Shop(spark, example_dir).sales()


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)
