"""Queries that retrain on users' spam and ham reports and erase mail from closed mailboxes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.evaluation import nightly
from mailsift.models.word import WordModel
from mailsift.operators.copies import deduplicate
from mailsift.operators.records import extract_distinct_subjects, build_training_records
from mailsift.plans import erasure, promotion
from mailsift.plans import feedback as jobs
from mailsift.plans.hashed import LIST_SUFFIX, write_subject_parts, write_subjects
from mailsift.plans.word import classify_with_word_model
from mailsift.queries.shared import fit_and_save_word_model
from mailsift.sources.scratch import Workspace, new_scratch_path, scratch_scope, stage
from mailsift.sources.snapshots import publish_table
from mailsift.sources.tables import read_table, read_tables, table_path

RETRAINING_CUTOFF = datetime(2025, 4, 21)


def merge_reports_into_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training corpus, upsert the reports into it, and return each message's outcome."""
    labeled, inbox, reports = _read_mail_and_reports(spark, data_dir)
    corpus_path = new_scratch_path(spark, "corpus")
    jobs.store_corpus(labeled, corpus_path)
    return jobs.merge_reports(corpus_path, labeled, inbox, reports).selectExpr(
        "msg_id",
        "label",
        "filed_label AS old_label",
        "CASE WHEN filed_label IS NULL THEN 'added' WHEN filed_label = label THEN 'kept'"
        " ELSE 'relabeled' END AS outcome",
        "bigint(octet_length(raw)) AS raw_bytes",
    )


def update_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved word model from the reports, and return its terms with count deltas."""
    model_path = fit_and_save_word_model(spark, data_dir)
    update = jobs.update_word_model(
        model_path, *_read_mail_and_reports(spark, data_dir)
    )
    terms = update.model.terms.join(update.changes, "term", "left").fillna(0)
    return update.model.with_stats(terms)


def rescore_after_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store verdicts, update the model from reports, rescore, and return the changed verdicts."""
    model_path = fit_and_save_word_model(spark, data_dir)
    verdicts_path = new_scratch_path(spark, "verdicts")
    classify_with_word_model(
        spark, model_path, verdicts_path, table=table_path(data_dir, "inbox_mail")
    )
    jobs.update_word_model(model_path, *_read_mail_and_reports(spark, data_dir))
    return jobs.rescore_verdicts(spark, model_path, verdicts_path).select(
        "msg_id", "mailbox_id", "old_verdict", "new_verdict", "log_spam", "log_ham"
    )


def classify_with_daily_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining: classify each message with the model as of its received date."""
    scored = nightly.classify_with_daily_models(
        *_read_mail_and_reports(spark, data_dir)
    )
    return scored.select(
        "msg_id", "received_on", "vocab_size", "log_spam", "log_ham", "verdict"
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on reports before a cutoff, evaluate on later mail, and promote only if better."""
    live_path = fit_and_save_word_model(spark, data_dir)
    candidate_path = new_scratch_path(spark, "candidate")
    tables = _read_mail_and_reports(spark, data_dir)
    return promotion.retrain_and_promote(
        live_path, candidate_path, *tables, RETRAINING_CUTOFF
    )


def refresh_subject_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite ham.txt and spam.txt after merging reports; list each subject's old and new file."""
    labeled, inbox, reports = _read_mail_and_reports(spark, data_dir)
    corpus_path = new_scratch_path(spark, "corpus")
    lists_path = new_scratch_path(spark, "subject-lists")

    def write_lists(mail: DataFrame, file_name_col: str) -> DataFrame:
        lines = write_subjects(extract_distinct_subjects(mail), lists_path)
        return lines.select(
            "subject", F.concat("label", F.lit(LIST_SUFFIX)).alias(file_name_col)
        )

    before = stage(
        write_lists(jobs.store_corpus(labeled, corpus_path), "old_file_name"),
        "old-lists",
    )
    after = write_lists(
        jobs.merge_reports(corpus_path, labeled, inbox, reports), "file_name"
    )
    return after.join(before, "subject", "left")


def erase_closed_mailboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate all stores, erase mail from closed mailboxes, and return the changed item counts."""
    labeled, inbox, reports = _read_mail_and_reports(spark, data_dir)
    stores = erasure.MailStores.under(new_scratch_path(spark, "stores"))
    with scratch_scope(spark):
        corpus = jobs.store_corpus(labeled, stores.corpus)
        WordModel.fit(build_training_records(corpus), path=stores.model)
        write_subject_parts(extract_distinct_subjects(corpus), stores.subjects)
        inbox_path = table_path(data_dir, "inbox_mail")
        classify_with_word_model(spark, stores.model, stores.verdicts, table=inbox_path)
        publish_table(
            deduplicate(reports, "report_id"), stores.reports, erasure.REPORTS_TABLE
        )

    mail_to_erase = erasure.find_closed_mailbox_mail(
        read_table(spark, data_dir, "mailboxes"), labeled, inbox
    )
    with Workspace(spark) as workspace:
        before = workspace.stage(erasure.inventory(spark, stores), "inventory")
        erasure.erase_messages(stores, mail_to_erase)
        after = erasure.inventory(spark, stores).withColumnRenamed("count", "new_count")
        joined = before.withColumnRenamed("count", "old_count").join(
            after, ["store", "item"], "full"
        )
        return stage(joined.fillna(0).filter("old_count != new_count"), "erased-items")


def _read_mail_and_reports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "labeled_mail", "inbox_mail", "mail_reports")
