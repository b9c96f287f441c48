"""Open saved models, raising descriptive errors for missing or invalid ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from mailsift.errors import ModelError
from mailsift.sources.snapshots import Snapshot


@contextmanager
def open_model(spark: SparkSession, path: str, kind: str) -> Iterator[Snapshot]:
    """Yield the latest snapshot at ``path``; read errors in the block become ``ModelError``."""
    try:
        snapshot = Snapshot.latest(spark, path)
        if not snapshot.version:
            raise ModelError(f"there is no model at {path}")
        if snapshot.info.get("kind") != kind:
            raise ModelError(f"{path} does not hold a {kind} model")
        yield snapshot
    except (AnalysisException, KeyError, TypeError, ValueError) as error:
        raise ModelError(f"the model at {path} is unreadable: {error}") from error
