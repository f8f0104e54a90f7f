import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dealtrail.operators.skew import MIN_SLICE_ROWS_SETTING
from dealtrail.session import build_session
from dealtrail.sources.paths import SharedPath
from dealtrail.sources.scratch import create_scratch_dir
from dealtrail.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a non-UTC time zone with DST, since neither should affect results."""
    session = build_session(
        "dealtrail-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code path."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins. Explicit broadcast hints still apply."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def folder(spark: SparkSession) -> SharedPath:
    return create_scratch_dir(spark)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark)
