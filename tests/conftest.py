import os
from functools import partial
from pathlib import Path

import pytest

from tests.awkward import EdgeCaseTableGenerator
from tests.support import append_rows, assert_matches_sql
from trunkline.session import build_session
from trunkline.sources.tables import SCHEMAS
from trunkline.workspace import run_concurrently


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession that retries a failed task once. Its time zone has DST gaps, which must not affect results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Root directory of the sample tables, with one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return append_rows(
        str(tmp_path_factory.mktemp("awkward")),
        **EdgeCaseTableGenerator(seed=1).tables(),
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return append_rows(
        str(tmp_path_factory.mktemp("empty")), **dict.fromkeys(SCHEMAS, ())
    )


@pytest.fixture
def on_all_tables(spark, sample_tables, awkward_tables, empty_tables):
    """Return a function that runs a check concurrently on the sample, edge-case and empty datasets."""
    data_dirs = (sample_tables, awkward_tables, empty_tables)
    return lambda check: run_concurrently(
        spark, *(partial(check, data_dir) for data_dir in data_dirs)
    )


@pytest.fixture
def matches_sql(spark, on_all_tables):
    """Return a function that asserts a job's output matches a reference SQL query on all three datasets."""
    return lambda job, sql: on_all_tables(
        lambda data_dir: assert_matches_sql(job(spark, data_dir), data_dir, sql)
    )


@pytest.fixture
def data(tmp_path) -> str:
    """Temporary directory path for input tables."""
    return str(tmp_path / "data")


@pytest.fixture
def output(tmp_path) -> str:
    """Temporary directory path for job output."""
    return str(tmp_path / "output")
