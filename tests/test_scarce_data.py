"""Tests for queries on tiny synthetic datasets that cause missing classes and zero denominators."""

from __future__ import annotations

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.mail import timestamp_at, message, write_data_dir
from tests.support.queries import QUERIES, SQL

# Week 1 has only ham, week 2 has a record with no tokens, and the latest mail has no spam.
LABELED = [
    (1, "ham", 1, timestamp_at(days=-28), message("notes notes lunch")),
    (2, "spam", 1, timestamp_at(days=-21), message("!!!")),
    (3, "spam", 1, timestamp_at(days=-14), message("win win win cash")),
    (4, "ham", 2, timestamp_at(days=-7), message("notes cash")),
    (9, "ham", None, timestamp_at(days=-7), None),
    (10, "ham", None, timestamp_at(days=-6), message("")),
]
INBOX = [
    (101, 1, None, timestamp_at(days=0), message("win")),
    (102, 1, None, timestamp_at(days=1), message("win notes")),
    (103, 2, None, timestamp_at(days=2), None),
    (104, 2, None, timestamp_at(days=3), message("prize")),
    (105, 3, None, timestamp_at(days=4), message("...")),
]
REPORTS = {
    "no_reports": [],
    "nothing_scored_is_judged": [(1, 103, "ham", timestamp_at(days=2))],
    # The only spam with terms has its label withdrawn on day 0; new spam is reported on day 2.
    "only_spam_is_judged": [
        (1, 3, None, timestamp_at(hours=1)),
        (2, 104, "spam", timestamp_at(days=2)),
    ],
}

LABELED_MAIL_QUERIES = [
    "word_cross_validation",
    "word_weekly_backtest",
    "word_leave_one_out",
    "vocabulary_growth",
    "daily_term_drift",
    "select_terms_chi_square",
    "word_models_per_domain",
    "bucket_collisions",
    "merge_model_files",
]
REPORT_QUERIES = [
    "classify_with_daily_models",
    "word_learning_curve",
    "word_grid_search",
    "hashed_grid_search",
    "compare_classifiers",
    "roc_curve",
    "auc_by_domain",
    "thresholds_for_ham_loss",
]


@pytest.mark.parametrize(
    ("name", "reports"),
    [
        *((name, "no_reports") for name in LABELED_MAIL_QUERIES),
        *((name, reports) for name in REPORT_QUERIES for reports in REPORTS),
    ],
)
def test_query_matches_sql_on_minimal_data(spark, tmp_path, name, reports):
    data_dir = write_data_dir(
        tmp_path, labeled_mail=LABELED, inbox_mail=INBOX, mail_reports=REPORTS[reports]
    )
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL[name])
