import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests import awkward, small_shop
from tests.frames import SMALL_DATA_CONF
from tillbook.schema import Tables
from tillbook.session import build_session, changed_settings
from tillbook.sources.store import Store


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def settings(spark: SparkSession) -> Callable:
    """Provide a context manager that temporarily overrides the Spark session config."""
    return partial(changed_settings, spark)


@pytest.fixture(scope="module")
def tiny_jobs(settings: Callable) -> Iterator[None]:
    """Apply the small-data config for job output and restart tests, where planning would dominate the runtime."""
    with settings(SMALL_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_parquet_inputs(
        tmp_path_factory.mktemp("awkward"), awkward.build_rows(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_parquet_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shop(spark: SparkSession) -> Tables:
    return small_shop.tables(spark)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def shop_store(
    spark: SparkSession, shop: Tables, tmp_path_factory: pytest.TempPathFactory
) -> Store:
    """Return a shared store with the `small_shop` tables as its only load. Tests must not modify it."""
    loaded_store = Store(spark, str(tmp_path_factory.mktemp("shop") / "store"))
    loaded_store.publish("small-shop", shop)
    return loaded_store
