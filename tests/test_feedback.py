"""Tests for applying reports to the corpus, model and verdicts, in any order and after crashes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailsift import (
    WordModel,
    build_word_model,
    classify_with_word_model,
    read_published,
)
from mailsift.errors import InputError, ModelError
from mailsift.models.calibration import Calibration
from mailsift.operators.feedback import UNMATCHED_REPORTS
from mailsift.plans import VERDICTS_TABLE, feedback
from mailsift.queries.shared import fit_and_save_word_model
from mailsift.sources.mail import MESSAGES_TABLE
from mailsift.sources.tables import read_tables, table_path
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.mail import (
    timestamp_at,
    frame,
    make_inbox_rows,
    make_labeled_rows,
    read_rows,
)

TABLES = ("labeled_mail", "inbox_mail", "mail_reports")


@pytest.fixture
def merged(awkward_dir) -> dict:
    return plain.build_merged_corpus(
        *(read_rows(awkward_dir, table) for table in TABLES)
    )


def test_model_update_is_order_independent_and_idempotent(
    spark, awkward_dir, merged, crash_on_publish
):
    labeled, inbox, reports = read_tables(spark, awkward_dir, *TABLES)
    path = fit_and_save_word_model(spark, awkward_dir)
    feedback.update_word_model(path, labeled, inbox, reports.filter("report_id >= 200"))
    crash_on_publish()
    with pytest.raises(RuntimeError):
        feedback.update_word_model(path, labeled, inbox, reports)
    feedback.update_word_model(path, labeled, inbox, reports.filter("report_id < 250"))

    assert feedback.update_word_model(path, labeled, inbox, reports).changes.isEmpty()
    model = WordModel.load(spark, path)
    expected = plain.WordModel(merged.values())
    assert_same_rows(model.terms, expected.rows())
    assert model.description() == WordModel.over(model.terms).description()
    assert model.stats.vocab_size == len(expected.vocabulary)
    assert model.stats.spam_terms == len(expected.counts["spam"])


def test_model_update_rejects_mismatched_corpus(spark, awkward_dir):
    path = fit_and_save_word_model(spark, awkward_dir)
    stats_before = WordModel.load(spark, path).stats
    other_corpus = frame(
        spark, "labeled_mail", make_labeled_rows([("spam", "unheard of")])
    )
    inbox = frame(spark, "inbox_mail", [])
    reports = frame(spark, "mail_reports", [(1, 1, "ham", timestamp_at())])
    with pytest.raises(ModelError, match="not built from"):
        feedback.update_word_model(path, other_corpus, inbox, reports)
    assert WordModel.load(spark, path).stats == stats_before


def test_corpus_merge_is_atomic_and_idempotent(
    spark, awkward_dir, merged, tmp_path, crash_on_publish
):
    tables = read_tables(spark, awkward_dir, *TABLES)
    corpus_path = str(tmp_path / "corpus")
    original = feedback.store_corpus(tables[0], corpus_path)
    crash_on_publish()
    with pytest.raises(RuntimeError):
        feedback.merge_reports(corpus_path, *tables)
    assert_same_rows(read_published(spark, corpus_path, MESSAGES_TABLE), original)

    expected = [(msg_id, *content) for msg_id, content in merged.items()]
    for _ in range(2):
        corpus = feedback.merge_reports(corpus_path, *tables)
        assert_same_rows(corpus.select("msg_id", "label", "raw"), expected)

    rebuilt_model = build_word_model(
        spark, str(tmp_path / "model"), table=corpus_path
    ).model
    assert_same_rows(rebuilt_model.terms, plain.WordModel(merged.values()).rows())


def test_unmatched_report_is_applied_to_late_arriving_message(spark, tmp_path):
    labeled = frame(spark, "labeled_mail", make_labeled_rows())
    corpus_path = str(tmp_path)
    inbox = frame(spark, "inbox_mail", make_inbox_rows("late arrival"))
    reports = frame(spark, "mail_reports", [(1, 101, "spam", timestamp_at())])
    feedback.store_corpus(labeled, corpus_path)

    assert (
        feedback.merge_reports(corpus_path, labeled, inbox.limit(0), reports).count()
        == 7
    )
    assert read_published(spark, corpus_path, UNMATCHED_REPORTS).first().report_id == 1

    corpus = feedback.merge_reports(corpus_path, labeled, inbox, reports.limit(0))
    assert_same_rows(
        corpus.filter("msg_id = 101").select("label", "filed_label"), [("spam", None)]
    )
    assert read_published(spark, corpus_path, UNMATCHED_REPORTS).isEmpty()


def test_rescoring_keeps_one_row_per_message(spark, awkward_dir, tmp_path):
    model_path = fit_and_save_word_model(spark, awkward_dir)
    verdicts_path = str(tmp_path / "verdicts")
    inbox_path = table_path(awkward_dir, "inbox_mail")
    classify_with_word_model(spark, model_path, verdicts_path, table=inbox_path)
    feedback.update_word_model(model_path, *read_tables(spark, awkward_dir, *TABLES))

    assert not feedback.rescore_verdicts(spark, model_path, verdicts_path).isEmpty()
    assert feedback.rescore_verdicts(spark, model_path, verdicts_path).isEmpty()
    recomputed = classify_with_word_model(
        spark, model_path, str(tmp_path / "afresh"), table=inbox_path
    )
    assert_same_rows(read_published(spark, verdicts_path, VERDICTS_TABLE), recomputed)
    assert recomputed.count() == recomputed.agg(F.count_distinct("msg_id")).first()[0]


def test_updates_reject_compat_model_and_missing_stores(spark, awkward_dir, tmp_path):
    tables = read_tables(spark, awkward_dir, *TABLES)
    with pytest.raises(ModelError, match="compat"):
        feedback.update_word_model(
            fit_and_save_word_model(spark, awkward_dir, compat=True), *tables
        )
    with pytest.raises(ModelError, match="no model"):
        feedback.update_word_model(str(tmp_path), *tables)
    with pytest.raises(InputError, match="no stored corpus"):
        feedback.merge_reports(str(tmp_path), *tables)


def test_model_update_invalidates_calibration(spark, awkward_dir):
    path = fit_and_save_word_model(spark, awkward_dir)
    Calibration([0.0], [0.5]).save(spark, path)
    feedback.update_word_model(path, *read_tables(spark, awkward_dir, *TABLES))
    with pytest.raises(ModelError, match="not been calibrated"):
        Calibration.load(spark, path)
