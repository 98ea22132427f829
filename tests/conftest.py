import os
import re
import shutil
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from doorstep.session import build_session
from doorstep.sources.files import SharedPath
from tests.helpers import write_shop
from tests.odd_shop import make_edge_case_shop


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use several partitions and disable coalescing so that even tiny groups span partitions.
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Use a time zone with daylight saving time, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def interrupt(monkeypatch) -> Callable[[str], None]:
    """Fail the next write to a folder matching a pattern, after its files are staged but before the commit."""
    original_rename, patterns = SharedPath.rename, []

    def failing_rename(
        path: SharedPath, target: SharedPath, replace: bool = False
    ) -> None:
        if patterns and re.search(patterns[0], str(target)):
            patterns.pop(0)
            # Simulate the orphaned staging folder that a killed job would leave.
            shutil.copytree(str(path), f"{path}-left-behind")
            raise InterruptedError(f"interrupted before {target}")
        original_rename(path, target, replace)

    monkeypatch.setattr(SharedPath, "rename", failing_rename)
    return patterns.append


def sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a sample dataset with a few hundred orders."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a sample dataset with a few thousand orders, enough to train a model."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("odd"), make_edge_case_shop())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"), {})
