"""Tests for promoting retrained models and refreshing deployed model files on synthetic mail."""

from __future__ import annotations

import pytest

from mailsift import WordModel
from mailsift.operators.records import build_training_records
from mailsift.plans.model_files import refresh_model_files
from mailsift.plans.promotion import retrain_and_promote
from mailsift.sources.snapshots import Snapshot
from tests.support.compare import assert_same_rows
from tests.support.mail import timestamp_at, frame, make_labeled_rows, message

CUTOFF = timestamp_at(days=10)


@pytest.fixture
def trial(spark, tmp_path):
    """Provide a function that runs a promotion trial on (day, subject, reported label) tuples."""
    labeled_df = frame(spark, "labeled_mail", make_labeled_rows())
    WordModel.fit(build_training_records(labeled_df), path=f"{tmp_path}/live")

    def run_trial(mail: list[tuple], extra_reports: tuple = ()) -> list[tuple]:
        indexed_mail = list(enumerate(mail, start=100))
        inbox = [
            (n, 1, None, timestamp_at(days=day), message(subject))
            for n, (day, subject, _) in indexed_mail
        ]
        reports = [
            *(
                (n, n, label, timestamp_at(days=day))
                for n, (day, _, label) in indexed_mail
            ),
            *extra_reports,
        ]
        tables = (
            labeled_df,
            frame(spark, "inbox_mail", inbox),
            frame(spark, "mail_reports", reports),
        )
        result_df = retrain_and_promote(
            f"{tmp_path}/live", f"{tmp_path}/candidate", *tables, CUTOFF
        )
        return list(map(tuple, result_df.collect()))

    return run_trial


def test_better_candidate_is_promoted_exactly_once(
    spark, tmp_path, trial, crash_on_publish
):
    mail = [(9, "lottery", "spam"), (10, "lottery", "spam"), (11, "meeting", "ham")]
    crash_on_publish(after=True)
    with pytest.raises(RuntimeError):
        trial(mail)
    assert WordModel.load(spark, f"{tmp_path}/live").stats.vocab_size == 18

    assert trial(mail) == [
        ("current", 18, 0, 1, 0, 1, False),
        ("candidate", 19, 1, 0, 0, 1, True),
    ]
    assert WordModel.load(spark, f"{tmp_path}/live").stats.vocab_size == 19
    assert Snapshot.latest(spark, f"{tmp_path}/candidate").info["trial"]["promoted"]
    assert trial(mail) == [
        ("current", 19, 1, 0, 0, 1, True),
        ("candidate", 19, 1, 0, 0, 1, False),
    ]


def test_more_accurate_candidate_with_more_false_positives_is_not_promoted(trial):
    mail = [(day, "lottery", "spam") for day in (9, 10, 11)] + [(12, "lottery", "ham")]
    assert trial(mail) == [
        ("current", 18, 0, 2, 0, 1, True),
        ("candidate", 19, 2, 0, 1, 0, False),
    ]


def test_candidate_missing_a_class_makes_no_predictions(trial):
    withdrawals = tuple((n, n, None, timestamp_at()) for n in (1, 2, 3))
    assert trial([(11, "meeting", "ham")], withdrawals)[1] == (
        "candidate",
        11,
        0,
        0,
        0,
        0,
        False,
    )


def test_refresh_updates_file_headers_and_is_idempotent(spark, tmp_path):
    model_texts = [
        "0.5\n0.5\n1\n999998\n30\nwin;0;2\nold;4;0\n",
        "0.5\n0.5\n1\n1\n2\n",
        "NaN\n",
    ]
    inbox = [
        (n, n, None, timestamp_at(), message(s))
        for n, s in enumerate(["win win new", "!", "x"])
    ]
    tables = (
        frame(spark, "model_files", enumerate(model_texts)),
        frame(
            spark, "mailboxes", [(n, "someone@example.test", None, n) for n in range(3)]
        ),
        frame(spark, "inbox_mail", inbox * 2),
        frame(
            spark, "mail_reports", [(n, n, "spam", timestamp_at()) for n in range(3)]
        ),
    )
    for _ in range(2):
        assert refresh_model_files(*tables, str(tmp_path)).unusable_models == 1
        (file,) = tmp_path.iterdir()
        model = WordModel.load(spark, str(file))
        assert_same_rows(model.terms, [("win", 2, 2), ("old", 4, 0), ("new", 1, 0)])
    assert file.name == "0.txt" and model.stats.p_spam == 3 / 1_000_001
    assert file.read_text().split("\n")[1:5] == [
        "0.000002999997000003",
        "3",
        "999998",
        "31",
    ]


def test_refresh_reports_overflow_without_blocking_other_models(spark, tmp_path):
    max_count = "9" * 18
    model_texts = [
        f"1\n1\n1\n1\n1\nwin;{count};0\n" for count in (max_count, max_count[1:] + "8")
    ]
    model_texts.append(f"1\n1\n1\n1\n{max_count}\n")
    result = refresh_model_files(
        frame(spark, "model_files", enumerate(model_texts)),
        frame(
            spark, "mailboxes", [(n, "someone@example.test", None, n) for n in range(3)]
        ),
        frame(
            spark,
            "inbox_mail",
            [(n, n, None, timestamp_at(), message("win")) for n in range(3)],
        ),
        frame(
            spark, "mail_reports", [(n, n, "spam", timestamp_at()) for n in range(3)]
        ),
        str(tmp_path),
    )
    reason = f"would be {10**18}, which a model file cannot hold"
    expected = [(0, f"spam_count {reason}"), (2, f"vocab_size {reason}")]
    assert_same_rows(result.overflowing, expected)
    (file,) = tmp_path.iterdir()
    assert file.name == "1.txt" and file.read_text().endswith(f"win;{max_count};0\n")
