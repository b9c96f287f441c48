"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mailsift import build_session
from mailsift.sources.snapshots import Snapshot
from tests.support import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory containing a few thousand generated messages."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing a few hundred messages, mostly edge cases."""
    return awkward_data.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over both data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def crash_on_publish(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that injects a single failure just before or after the next publish."""
    original_publish = Snapshot.publish

    def inject_failure(after: bool = False) -> None:
        def failing_publish(snapshot: Snapshot) -> Snapshot:
            monkeypatch.setattr(Snapshot, "publish", original_publish)
            if after:
                original_publish(snapshot)
            raise RuntimeError("simulated crash")

        monkeypatch.setattr(Snapshot, "publish", failing_publish)

    return inject_failure
