"""Shared fixtures: one local Spark session for all tests, and the test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from crmflow.session import build_session
from crmflow.sinks.tables import VersionedTable
from tests.awkward import generate_edge_case_tables
from tests.builders import write_archives

# Every Hypothesis example runs Spark jobs, so limit the example count and disable the deadline.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return an input directory with realistic sample data for 30 accounts."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small inputs with many ties, nulls, duplicates and invalid values."""
    return write_archives(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return an input directory in which every table is empty."""
    return write_archives(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes input archives (empty if omitted) and returns their directory."""
    return lambda **tables: write_archives(tmp_path / "input", **tables)


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def published(spark: SparkSession, output_dir: str) -> Callable[[str], DataFrame]:
    """Return a function that reads a published output table as a downstream consumer would."""
    return lambda table_name: VersionedTable(spark, f"{output_dir}/{table_name}").read()
