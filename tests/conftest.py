from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millwatch.session import build_session
from tests import awkward
from tests.frames import groups_cut_above


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test tables are too small to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone far from UTC to expose any time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["whole", "cut"])
def any_slicing(request, spark) -> Iterator[None]:
    """Run a test once without slicing, and once with nearly every row in its own slice."""
    with groups_cut_above(spark, 2 if request.param == "cut" else 10**9):
        yield


@pytest.fixture(params=["recorded", "awkward"])
def data_dir(request, spark, data_root, awkward_dir) -> Iterator[str]:
    """Yield a recorded data folder, then the edge-case one with all its larger groups sliced."""
    if request.param == "awkward":
        with groups_cut_above(spark, awkward.HOT_ROWS):
            yield awkward_dir
    else:
        yield str(data_root / {"recorded": "sf0.01", "small": "sf0.001"}[request.param])
