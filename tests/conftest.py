import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import generate_edge_case_tables
from tests.support import LARGE_TABLE_SETTINGS, write_source
from wardflow import build_session

# On tiny tables, runtime is dominated by code compilation and spawning subprocesses for local file operations.
_FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Use different DST-observing time zones for the session and the JVM, since results must not depend on either.
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    os.environ["JAVA_TOOL_OPTIONS"] = (
        f"-Duser.timezone=America/Los_Angeles {_FAST_JVM_OPTIONS}"
    )
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def source(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new source directory. Omitted tables are empty."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), tables)


@pytest.fixture(scope="session")
def odd_source(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Apply ``LARGE_TABLE_SETTINGS`` for the duration of one test."""
    for key, value in LARGE_TABLE_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_TABLE_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(autouse=True)
def retry_delays(monkeypatch: pytest.MonkeyPatch) -> list[float]:
    """Record transfer retry delays, in seconds, instead of sleeping."""
    delays: list[float] = []
    monkeypatch.setattr("wardflow.plans.transfer.sleep", delays.append)
    return delays
