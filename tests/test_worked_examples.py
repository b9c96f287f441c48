"""Boundary tests that compare query output on synthetic mail with hand-computed results."""

from __future__ import annotations

from math import log

import pytest

from tests.support.compare import assert_same_rows
from tests.support.mail import timestamp_at, make_labeled_rows, message, write_data_dir
from tests.support.queries import QUERIES

# Each class has two of the four terms, so the priors are equal and every weight is (1 + count) / 6.
BALANCED_CORPUS = [("spam", "win win win cash"), ("ham", "notes notes notes lunch")]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on (timestamp, subject) inbox rows, with IDs from 101."""

    def run_query(
        query_name: str,
        mail: list[tuple] = (),
        corpus: list[tuple] = BALANCED_CORPUS,
        **tables,
    ):
        inbox_rows = [
            (msg_id, 1, None, ts, message(subject))
            for msg_id, (ts, subject) in enumerate(mail, 101)
        ]
        tables.setdefault("mailboxes", [(1, "someone@example.test", "example.test", 5)])
        data_dir = write_data_dir(
            tmp_path,
            labeled_mail=make_labeled_rows(corpus),
            inbox_mail=inbox_rows + inbox_rows[:1],
            **tables,
        )
        return QUERIES[query_name](spark, data_dir)

    return run_query


def test_gap_of_exactly_30_minutes_extends_burst(result):
    timestamps = [
        timestamp_at(),
        timestamp_at(minutes=30),
        timestamp_at(minutes=60),
        *[timestamp_at(minutes=90, microseconds=1)] * 2,
    ]
    bursts_df = result("subject_bursts", [(ts, "Win, cash!") for ts in timestamps])
    assert_same_rows(
        bursts_df,
        [("win cash", timestamp_at(), timestamp_at(minutes=60), 3, 1, "spam")],
    )


def test_digest_rolling_window_includes_exactly_six_preceding_days(result):
    day_subject_pairs = [
        (0, "notes"),
        (0, "lunch"),
        (6, "win"),
        (7, "win"),
        (7, "cash"),
        (7, "notes"),
    ]
    digest_df = result(
        "mailbox_spam_digest",
        [(timestamp_at(days=day), subject) for day, subject in day_subject_pairs],
    )
    assert_same_rows(
        digest_df.drop("mailbox_id", "address"),
        [
            (timestamp_at(days=6).date(), 1, 1, 1 / 3, [103]),
            (timestamp_at(days=7).date(), 3, 2, 3 / 4, [105, 104]),
        ],
    )


def test_explain_verdicts_breaks_contribution_ties_by_term(result):
    explanations_df = result(
        "explain_verdicts", [(timestamp_at(), "win cash cash lunch unheard")]
    )
    expected = [
        (101, 1, "spam", "cash", 2, 2 * log(2)),
        (101, 2, "spam", "win", 1, log(4)),
    ]
    assert_same_rows(explanations_df, expected)


def test_drift_for_identical_overlapping_and_disjoint_distributions(result):
    # On the second day, the two distributions share half of their probability mass.
    subjects = [
        " ".join(subject for _, subject in BALANCED_CORPUS),
        "win win win cash x x x y",
        "x",
        "...",
    ]
    drift_df = result(
        "daily_term_drift",
        [(timestamp_at(days=day), subject) for day, subject in enumerate(subjects)],
    )
    rows = drift_df.orderBy("received_on").collect()
    assert [row[1:5] for row in rows] == [
        (1, 8, 0, 0),
        (1, 8, 4, 2),
        (1, 1, 1, 1),
        (1, 0, 0, 0),
    ]
    assert [row.divergence for row in rows] == pytest.approx(
        [0, 0.5, 1, None], abs=1e-12
    )


def test_train_on_errors_oscillates_on_conflicting_labels(result):
    # Ties resolve to ham, so the spam record is upweighted. The verdict then flips to spam,
    # so the ham record is upweighted.
    rounds_df = result("train_on_errors", corpus=[("spam", "offer"), ("ham", "offer")])
    tie_metrics = (0, 1, 0, 1, 0.5)
    spam_metrics = (1, 0, 1, 0, 0.5)
    token_counts = [(1, 1), (2, 1), (2, 2), (3, 2), (3, 3), (4, 3)]
    expected = [
        (n, *counts, *(spam_metrics if n % 2 else tie_metrics))
        for n, counts in enumerate(token_counts)
    ]
    assert_same_rows(rounds_df, expected)


def test_self_training_propagates_confident_pseudo_label(result):
    # Margins in round 1 are ln 512, ln 32 and 0, and only the first exceeds 5. Its pseudo-label
    # increments the spam count of "cash", which raises the second margin to ln 243 in round 2.
    # The third ends at ln 4.
    subjects = ["win win win win cash", "cash cash cash cash cash", "cash lunch"]
    pseudo_labeled = "spam", log((8 / 6) ** 5 / 2), log((1 / 6) ** 5 / 2), "spam"
    assert_same_rows(
        result(
            "self_training_word_model",
            [(timestamp_at(), subject) for subject in subjects],
        ),
        [
            (101, *pseudo_labeled),
            (102, *pseudo_labeled),
            (103, None, log(8 / 72), log(2 / 72), "spam"),
        ],
    )


def test_emerging_term_threshold_counts_messages_not_occurrences(result):
    subjects = ["coin rare rare win", "coin rare win", "coin coin win"]
    reports = [
        (1, 101, "spam", timestamp_at()),
        (2, 102, "spam", timestamp_at()),
        (3, 102, "ham", timestamp_at()),
    ]
    mail = [(timestamp_at(days=3 - n), subject) for n, subject in enumerate(subjects)]
    actual_df = result("emerging_terms", mail, mail_reports=reports)
    assert_same_rows(actual_df, [("coin", timestamp_at(days=1).date(), 3, 1, 1)])


def test_audit_compares_model_file_with_global_model_on_reported_mail_only(result):
    # The model file has equal priors and a single ham term, "win", so it classifies all mail as ham.
    model_files = [(5, "0.5\n0.5\n1\n1\n2\nwin;0;9\n")]
    reports = [
        (n, n, label, timestamp_at())
        for n, label in enumerate(["spam", "spam", "ham", "spam"], 101)
    ]
    mail = [
        (timestamp_at(), subject)
        for subject in ("win", "cash", "notes", "lunch", "win")
    ]
    audit_df = result(
        "audit_model_files", mail, model_files=model_files, mail_reports=reports
    )
    assert_same_rows(audit_df, [(5, 4, 0.25, 0.75)])


def test_detects_tagged_waves_without_false_positives(result):
    wave = [(timestamp_at(hours=5 + n), f"Win cash w{n}") for n in range(4)] + [
        (timestamp_at(days=9), "win cash")
    ]
    replies = [(timestamp_at(minutes=n), f"Re: r{n}") for n in range(5)]
    replies += [(timestamp_at(minutes=n), f"Re: Fwd: notes f{n}") for n in range(5)]
    low_rate_mail = [(timestamp_at(days=n), f"lunch notes t{n}") for n in range(8)]
    actual_df = result("tagged_subject_waves", wave + replies + low_rate_mail)
    assert_same_rows(actual_df, [("win cash", 5, 4, 5, timestamp_at(hours=5), 4)])
