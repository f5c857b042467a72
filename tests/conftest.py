import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linebook.operators.sampling import MIN_TASK_ROWS_SETTING
from linebook.session import build_session
from tests.support import awkward
from tests.support.frames import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    return build_session(
        "linebook tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Force partitioning and salting on small inputs, to exercise the code paths used at cluster scale."""
    with settings(
        spark,
        {MIN_TASK_ROWS_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample data at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward.write_datasets(
        tmp_path_factory.mktemp("awkward"), awkward.make_datasets(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return awkward.write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample data, edge-case data split into tiny tasks, and empty tables."""
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.01")
    request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(f"{request.param}_dir")
