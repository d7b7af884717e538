import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickloom import settings
from clickloom.session import build_session
from tests.shops import (
    ShopDataset,
    make_edge_case_dataset,
    make_sentinel_timestamp_dataset,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "clickloom-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark) -> SparkSession:
    """A session that treats nearly every key as skewed and disables auto-broadcast to force the large-scale plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.SPLIT_SORT_ABOVE.key, "12")
    session.conf.set(settings.RANGE_SWEEP_THRESHOLD.key, "1")
    session.conf.set(settings.BASKET_INTERSECTION_THRESHOLD.key, "2")
    session.conf.set(settings.SPARSE_STATES_THRESHOLD.key, "3")
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request) -> SparkSession:
    """Run a test once with the default plans and once with the skew-handling plans."""
    return request.getfixturevalue(request.param)


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """A sample large enough to train models and for sketches to become approximate."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward() -> ShopDataset:
    return make_edge_case_dataset(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def placeholder_dir(tmp_path_factory) -> str:
    return make_sentinel_timestamp_dataset().write(
        tmp_path_factory.mktemp("placeholder")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return ShopDataset().write(tmp_path_factory.mktemp("empty"))
