"""Read tables as streams, and publish each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from mailsift.session import apply_defaults
from mailsift.sources.scratch import new_scratch_path, scratch_scope
from mailsift.sources.snapshots import Snapshot
from mailsift.sources.tables import SCHEMAS

# Takes the latest published snapshot and a micro-batch, and returns a draft of the next version.
BatchHandler = Callable[[Snapshot, DataFrame], Snapshot]
PairedBatchHandler = Callable[[Snapshot, DataFrame, DataFrame], Snapshot]


def read_stream(
    spark: SparkSession, path: str, table: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that land anywhere under ``path``, using the schema of ``table``.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the batch size.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(recursiveFileLookup="true", **options).parquet(path)


def checkpoint_path(output_path: str) -> str:
    """Return the checkpoint location for the job that writes to ``output_path``."""
    return f"{output_path}/_checkpoint"


def publish_batches(
    stream: DataFrame, output_path: str, handler: BatchHandler
) -> DataStreamWriter:
    """Apply ``handler`` to the output exactly once per micro-batch.

    The batch ID is committed atomically with the batch's changes, so a batch replayed after a
    crash is either already committed or has had no effect. State is stored in RocksDB unless the
    session already configures a state store.
    """
    spark = stream.sparkSession
    apply_defaults(spark)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = Snapshot.latest(spark, output_path)
        if snapshot.info.get("batch_id") == batch_id:
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            handler(snapshot, batch_df).compact().with_info(batch_id=batch_id).publish()

    writer = stream.writeStream.option(
        "checkpointLocation", checkpoint_path(output_path)
    )
    return writer.foreachBatch(publish_batch)


def publish_paired_batches(
    mail: DataFrame, reports: DataFrame, output_path: str, handler: PairedBatchHandler
) -> DataStreamWriter:
    """Like ``publish_batches``, for two streams. ``handler`` may read its inputs more than once."""
    spark = mail.sparkSession
    combined_df = mail.selectExpr("struct(*) AS mail").unionByName(
        reports.selectExpr("struct(*) AS report"), allowMissingColumns=True
    )

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        staged_df = materialize_batch(spark, batch_df)
        inputs = (
            staged_df.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in staged_df.columns
        )
        return handler(snapshot, *inputs)

    return publish_batches(combined_df, output_path, process_batch)


def materialize_batch(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Write a micro-batch to scratch storage and read it back, for handlers that reuse it."""
    path = new_scratch_path(spark, "batch")
    batch_df.write.parquet(path)
    # Read with the caller's session, since the batch's session has adaptive execution disabled.
    return spark.read.schema(batch_df.schema).parquet(path)


def collect_distinct_dates(df: DataFrame, column: str) -> set[date]:
    """Collect the distinct dates in a column. The result is small regardless of the row count."""
    return {day for (day,) in df.select(column).distinct().collect()}


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a streaming query, process all available data, and stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
