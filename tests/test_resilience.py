"""Tests for resilience to executor loss, duplicate-heavy input and driver-only installs."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

import mailsift
from mailsift.operators.copies import deduplicate
from mailsift.queries import insights, model_steps, validation
from mailsift.streaming.batches import read_stream
from tests.support.compare import assert_same_rows
from tests.support.mail import make_inbox_rows, write_rows


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        validation.split_by_percentage,
        insights.bucket_collisions,
        model_steps.decide_class,
    ],
)
def test_result_is_recomputed_from_shared_storage_after_executor_loss(
    spark, awkward_dir, query
):
    result_df = query(spark, awkward_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)


def test_bulk_duplicates_are_dropped_before_state_store(spark, tmp_path):
    duplicate_row, unique_row = make_inbox_rows("again and again", "once")
    write_rows(
        tmp_path / "in" / "0.parquet",
        "inbox_mail",
        [*[duplicate_row] * 25_000, unique_row],
    )
    deduplicated_df = deduplicate(
        read_stream(spark, str(tmp_path / "in"), "inbox_mail"), "msg_id"
    )
    writer = deduplicated_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    query = writer.trigger(availableNow=True).start(str(tmp_path / "out"))
    query.awaitTermination()

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), [duplicate_row, unique_row]
    )
    (state_operator,) = query.recentProgress[0].stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 5


def test_jobs_run_with_package_available_only_on_driver(awkward_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(mailsift.__file__).parents[1])!r})
from mailsift import build_session
from mailsift.queries.streams import stream_folder_verdicts
spark = build_session({{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
assert not stream_folder_verdicts(spark, {awkward_dir!r}).isEmpty()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
