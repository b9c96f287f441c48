"""Tests for point-in-time scoring as of each message's timestamp. All mail is synthetic."""

from __future__ import annotations

import math

import pyarrow.parquet as pq

from mailsift import WordModel
from mailsift.models.word_history import score_as_of
from mailsift.sources import scratch
from mailsift.sources.tables import create_small_df
from tests.support.compare import assert_same_rows
from tests.support.mail import timestamp_at

COUNTS_SCHEMA = "term string, spam_count long, ham_count long"
MESSAGES_SCHEMA = "msg_id long, received_at timestamp_ntz, tokens array<string>"
NUM_MESSAGES = 300


def test_hot_terms_get_exact_counts_without_materializing_per_token_rows(
    spark, tmp_path, monkeypatch
):
    # Each hour increments the spam count of "offer" and adds one new ham term.
    hours = range(NUM_MESSAGES)
    deltas = [
        (timestamp_at(hours=n), *delta)
        for n in hours
        for delta in (("offer", 1, 0), (f"new{n}", 0, 1))
    ]
    term_counts = [
        ("offer", 1 + NUM_MESSAGES, 0),
        ("notes", 0, 1),
        *((f"new{n}", 0, 1) for n in hours),
    ]
    tokens = ["offer", "offer", *(f"new{n}" for n in range(40))]
    messages = [(n, timestamp_at(hours=n), tokens) for n in hours]

    monkeypatch.setattr(scratch, "shared_folder", lambda spark: f"file:{tmp_path}")
    scored_df = score_as_of(
        WordModel.over(create_small_df(spark, term_counts, COUNTS_SCHEMA)),
        create_small_df(spark, deltas, f"time timestamp_ntz, {COUNTS_SCHEMA}"),
        create_small_df(spark, messages, MESSAGES_SCHEMA),
    )

    def compute_expected_row(n: int) -> tuple:
        log_spam = math.log(1 / (n + 2)) + 2 * math.log(n + 2) - 42 * math.log(n + 3)
        log_ham = (
            math.log((n + 1) / (n + 2))
            + min(n, 40) * math.log(2)
            - 42 * math.log(2 * n + 3)
        )
        return n, n + 2, log_spam, log_ham

    actual_df = scored_df.select("msg_id", "vocab_size", "log_spam", "log_ham")
    assert_same_rows(actual_df, [compute_expected_row(n) for n in hours])
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert 0 < rows_written <= 2 * NUM_MESSAGES
