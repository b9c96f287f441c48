"""Tests that query results are unaffected by executor loss during a job."""

from __future__ import annotations

import threading

import pytest

from mailsift.llm import queries, repair_conversations
from mailsift.llm.recipe import read_corpus_table
from tests.support.compare import assert_same_rows
from tests.test_resilience import simulate_executor_loss

# Spark aborts a stage after four consecutive failed attempts.
NUM_EXECUTOR_LOSSES = 3


def repaired_conversations(spark, data_dir):
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    return repair_conversations(turns_df, stretch_turns=3).transcript_digests()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_classes,
        queries.token_files,
        queries.source_divergences,
        queries.fingerprint_components,
        repaired_conversations,
    ],
)
def test_query_recovers_from_lost_shuffle_output(spark, sample_dir, query):
    expected = query(spark, sample_dir).collect()
    finished = threading.Event()

    def inject_executor_failures() -> None:
        for _ in range(NUM_EXECUTOR_LOSSES):
            if not finished.wait(0.7):
                simulate_executor_loss(spark)

    failure_thread = threading.Thread(target=inject_executor_failures)
    failure_thread.start()
    try:
        result_df = query(spark, sample_dir)
        assert_same_rows(result_df, expected)
    finally:
        finished.set()
        failure_thread.join()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
