"""Replay stored data through a streaming job to backfill its output or test checkpoint recovery.

Data is delivered in batches (``waves``), each after the previous one is processed. Halfway through,
the job is stopped, a batch arrives while it is down, and the job restarts from its checkpoint.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mailsift.session import changed_settings, parallelism
from mailsift.sources.files import Location
from mailsift.sources.folders import unpack_files
from mailsift.sources.scratch import new_scratch_path

DEFAULT_NUM_BATCHES = 3

_BYTES_PER_PARTITION = 128 << 20
_MIN_BYTES_PER_TASK = 32 << 10


class Feed(Protocol):
    """Stored data that can be delivered to a streaming source in batches."""

    waves: int
    size_bytes: int

    def deliver(self, batch_index: int) -> bool:
        """Deliver one batch and return whether it contained any data."""


class TableFeed:
    """Deliver rows as Parquet files in ``waves`` batches, each of which appears atomically.

    ``batch_expr`` assigns each row a zero-based batch index. The default is round-robin, so that
    every batch contains late rows and duplicates of earlier ones.
    """

    def __init__(
        self,
        rows: DataFrame,
        waves: int = DEFAULT_NUM_BATCHES,
        batch_expr: Column | None = None,
    ):
        spark = rows.sparkSession
        root = Location(spark, new_scratch_path(spark, "replay"))
        self._waiting = root / "waiting"
        self._landing = root / "landing"
        batch_expr = (
            F.monotonically_increasing_id() % waves
            if batch_expr is None
            else batch_expr
        )
        rows.withColumn("wave", batch_expr).write.partitionBy("wave").parquet(
            self._waiting.path
        )
        if not self._waiting.names():
            # Without an input file, no micro-batch would run and the job would publish no tables.
            rows.write.parquet(f"{self._waiting}/wave=0")
        self._landing.make_folder()
        self.waves, self.size_bytes = waves, self._waiting.size()
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(self._landing.path)

    def deliver(self, batch_index: int) -> bool:
        """Move one batch's files into the landing directory."""
        batch_dir = self._waiting / f"wave={batch_index}"
        if has_files := batch_dir.exists():
            batch_dir.move_to(self._landing / f"wave-{batch_index}")
        return has_files


class MailAndReportsFeed(TableFeed):
    """Deliver incoming mail and reports together as the ``mail`` and ``reports`` streams.

    If ``interval`` is set, each batch spans that duration, starting at midnight before the first
    message. Reports outside the mail's time range are clamped to the first or last batch.
    """

    def __init__(
        self, mail: DataFrame, reports: DataFrame, interval: timedelta | None = None
    ):
        combined = mail.unionByName(reports, allowMissingColumns=True)
        super().__init__(
            combined, *(_assign_batches_by_time(mail, interval) if interval else ())
        )
        self.mail = self.stream.filter("report_id IS NULL").select(*mail.columns)
        self.reports = self.stream.filter("report_id IS NOT NULL").select(
            *reports.columns
        )


class FolderFeed:
    """Extract the files under one top-level archive directory into ``folder`` in batches."""

    def __init__(self, archive: DataFrame, name: str, waves: int = DEFAULT_NUM_BATCHES):
        spark = archive.sparkSession
        self._files = archive.filter(F.col("file_path").startswith(f"{name}/"))
        self._root = Location(spark, new_scratch_path(spark, "replay"))
        (self._root / name).make_folder()
        self.folder = f"{self._root}/{name}"
        self.waves = waves
        self.size_bytes = self._files.agg(F.sum(F.length("file_bytes"))).first()[0] or 0

    def deliver(self, batch_index: int) -> bool:
        """Write one batch's files."""
        in_batch = F.pmod(F.xxhash64("file_path"), F.lit(self.waves)) == batch_index
        return unpack_files(self._files.filter(in_batch), self._root.path) > 0


def replay(spark: SparkSession, writer: DataStreamWriter, feed: Feed) -> None:
    """Run ``writer``, whose stream reads from ``feed``, until every batch has been processed."""
    min_partitions = feed.size_bytes // _BYTES_PER_PARTITION
    max_useful_tasks = feed.size_bytes // feed.waves // _MIN_BYTES_PER_TASK + 1
    num_tasks = min(
        parallelism(spark),
        max(
            min_partitions, min(max_useful_tasks, spark.sparkContext.defaultParallelism)
        ),
    )
    settings = {
        # Streaming does not coalesce small partitions, and each writes state files in every batch.
        "spark.sql.shuffle.partitions": str(num_tasks),
        # Unless capped, Spark uses one task per file to list the files in a batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks),
    }
    restart_index = (feed.waves + 1) // 2
    with changed_settings(spark, settings):
        for start, end in ((0, restart_index), (restart_index, feed.waves)):
            feed.deliver(start)
            query = writer.start()
            try:
                query.processAllAvailable()
                for batch_index in range(start + 1, end):
                    if feed.deliver(batch_index):
                        query.processAllAvailable()
            finally:
                query.stop()


def _assign_batches_by_time(mail: DataFrame, interval: timedelta) -> tuple[int, Column]:
    start_date, max_timestamp = mail.selectExpr(
        "date(min(received_at))", "string(max(received_at))"
    ).first()
    if start_date is None:
        return 1, F.lit(0)
    num_batches = (
        datetime.fromisoformat(max_timestamp) - datetime.combine(start_date, time())
    ) // interval + 1
    elapsed = F.coalesce("received_at", "reported_at") - F.lit(start_date).cast(
        "timestamp_ntz"
    )
    batch_expr = F.floor(elapsed.cast("long") / interval.total_seconds())
    return num_batches, F.least(
        F.greatest(batch_expr, F.lit(0)), F.lit(num_batches - 1)
    )
