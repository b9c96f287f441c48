"""Stage intermediate tables in the cluster's shared checkpoint folder.

A result that is used more than once is written there and read back. Unlike a cache, it
survives executor loss, and later stages get column pruning and accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from mailsift.errors import InputError
from mailsift.session import changed_settings
from mailsift.sources.files import Location, ManagedFolder, generate_unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this setting, shuffle files remain until the driver JVM runs garbage collection.
RELEASE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{_scope.get() or shared_folder(spark)}/{generate_unique_name(purpose)}"


def stage(rows: DataFrame, purpose: str = "stage") -> DataFrame:
    """Eagerly materialize ``rows`` to Parquet and read them back, truncating the lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_large(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``stage``, but with zstd compression and cleanup of upstream shuffle files."""
    return _materialize_compressed(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged inside the ``with`` block on exit.

    Tables staged outside a scope are retained, because a DataFrame may still depend on them.
    """
    with ManagedFolder(Location(spark, shared_folder(spark)), "scope") as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)


class Workspace(ManagedFolder):
    """A temporary folder for corpus-sized tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(Location(spark, shared_folder(spark)), "workspace")

    def stage(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Like ``stage_large``, but scoped to the lifetime of this workspace."""
        return _materialize_compressed(
            rows, f"{self.path}/{generate_unique_name(purpose)}"
        )


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subfolder, which scope cleanup never deletes."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise InputError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = f"file:{_get_local_temp_dir().name}"
    return f"{checkpoint_dir.rstrip('/')}/mailsift-{sc.applicationId}"


def _materialize_compressed(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # The setting affects every job in the session, so do not override an explicit value.
    configured_value = spark.conf.get(RELEASE_SETTING, None)
    with changed_settings(spark, {} if configured_value else {RELEASE_SETTING: "true"}):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint folder for local sessions. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="mailsift-", ignore_cleanup_errors=True)
