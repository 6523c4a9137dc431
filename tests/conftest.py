"""Shared pytest fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from annals.session import get_session
from annals.sources.orc import write_orc
from annals.sources.store import Store
from tests.hostile import write_adversarial_tables
from tests.support import physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_session(
        "annals tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("hostile")
    write_adversarial_tables(folder, seed=1)
    return str(folder)


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of the test."""
    with ExitStack() as stack:

        def set_conf(key: str, value: str) -> None:
            previous = spark.conf.get(key, None)
            stack.callback(
                lambda: (
                    spark.conf.set(key, previous) if previous else spark.conf.unset(key)
                )
            )
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture
def as_if_large(setting: Callable[[str, str], None]) -> None:
    """Disable auto-broadcast so operators detect hot keys and use their large-table code paths."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of each DataFrame written as ORC during the test."""
    plans = []

    def capture_and_write(df, *args) -> None:
        plans.append(physical_plan(df))
        write_orc(df, *args)

    for module in ("orc", "store"):
        monkeypatch.setattr(f"annals.sources.{module}.write_orc", capture_and_write)
    return plans


@pytest.fixture(params=[None, "exp_dt"], ids=["flat", "partitioned"])
def any_layout(
    spark: SparkSession, tmp_path: Path, request: pytest.FixtureRequest
) -> Store:
    return Store(spark, str(tmp_path / "store"), partition_by=request.param)
