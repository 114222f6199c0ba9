"""The session and the shops that the tests share."""

import os
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from starsift.session import build_session
from tests import shops
from tests.helpers import NO_BROADCAST_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(scratch / "derby.log")
    )
    return session


@pytest.fixture
def as_if_large(spark):
    """Makes every size check fail, so that the plans for large inputs run."""
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="session")
def sample_shop():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return shops.write_shop(
        tmp_path_factory.mktemp("awkward"), **shops.make_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shops.write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tiny_shop(tmp_path_factory):
    return shops.write_shop(
        tmp_path_factory.mktemp("tiny"),
        reviews=shops.TINY_REVIEWS,
        products=shops.TINY_PRODUCTS,
    )


@pytest.fixture(params=["sample_shop", "awkward_shop"])
def shop(request):
    """A realistic shop, then one full of odd rows."""
    return request.getfixturevalue(request.param)


def simulate_executor_loss(spark):
    """Forget all shuffle output and all cached blocks, as Spark does when their hosts go away."""
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        environment.blockManager().master().removeRdd(rdd_id, True)


@pytest.fixture
def losses(spark, monkeypatch):
    """Loses the executors after every action, and lists the actions after which it did."""
    happened = []

    def with_loss(action):
        def act(*arguments, **options):
            result = action(*arguments, **options)
            simulate_executor_loss(spark)
            happened.append(action.__name__)
            return result

        return act

    for name in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(DataFrame, name, with_loss(getattr(DataFrame, name)))
    monkeypatch.setattr(DataFrameWriter, "parquet", with_loss(DataFrameWriter.parquet))
    return happened
