"""Queries that train, save and apply the word model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.insights.misreading import find_misparsed_messages
from mailsift.labels import HAM, SPAM
from mailsift.models.texts import classify_texts
from mailsift.models.word_stages import WordClassifier
from mailsift.operators.records import deduplicate_messages
from mailsift.plans import word as jobs
from mailsift.plans.folders import import_folders
from mailsift.plans.hashed import classify_with_hashed_model
from mailsift.plans.routing import route_mail
from mailsift.queries.shared import (
    INBOX,
    fit_and_save_hashed_model,
    fit_and_save_word_model,
    unpack_mail_files,
    word_model,
)
from mailsift.session import parallelism
from mailsift.sources.files import Location
from mailsift.sources.mail import MESSAGES_TABLE
from mailsift.sources.model_text import HEADER_FIELDS, term_lines
from mailsift.sources.scratch import new_scratch_path
from mailsift.sources.snapshots import read_published
from mailsift.sources.tables import read_table, read_tables, create_small_df, table_path

MAIL_CHARSETS = ("UTF-8", "ISO-8859-1")


def build_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the word model, returning its terms, statistics and training accuracy."""
    return _build(spark, data_dir, compat=False)


def build_word_model_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word model with legacy string handling to match pre-Spark models."""
    return _build(spark, data_dir, compat=True)


def classify_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every incoming message with the saved word model."""
    verdicts_df = _classify_inbox(
        spark, data_dir, fit_and_save_word_model(spark, data_dir)
    )
    return verdicts_df.select("msg_id", "subject", "log_spam", "log_ham", "verdict")


def classify_word_model_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy filter's verdicts, including its 32-bit float underflow."""
    verdicts_df = _classify_inbox(
        spark, data_dir, fit_and_save_word_model(spark, data_dir, compat=True)
    )
    return verdicts_df.select("msg_id", "subject", "score_spam", "score_ham", "verdict")


def classify_with_bucketed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with a bucketed word model, which avoids shuffling the model at any size."""
    model_path = new_scratch_path(spark, "model")
    input_path = table_path(data_dir, "labeled_mail")
    jobs.build_word_model(
        spark, model_path, table=input_path, term_buckets=parallelism(spark)
    )
    verdicts_df = _classify_inbox(spark, data_dir, model_path)
    return verdicts_df.select("msg_id", "subject", "log_spam", "log_ham", "verdict")


def classify_with_word_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the word model in a Spark ML pipeline, save and reload it, then classify the inbox."""
    labeled_df, inbox_df = read_tables(spark, data_dir, "labeled_mail", "inbox_mail")
    pipeline_path = new_scratch_path(spark, "pipeline")
    Pipeline(stages=[WordClassifier()]).fit(labeled_df).write().session(spark).save(
        pipeline_path
    )
    verdicts_df = (
        PipelineModel.read().session(spark).load(pipeline_path).transform(inbox_df)
    )
    return deduplicate_messages(
        verdicts_df.select("msg_id", "subject", "log_spam", "log_ham", "verdict")
    )


def lookup_saved_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the inbox, leaving the verdict null for messages with out-of-vocabulary words."""
    verdicts_df = _classify_inbox(
        spark, data_dir, fit_and_save_word_model(spark, data_dir), unknown="hold"
    )
    return verdicts_df.select(
        "msg_id", "status", "token_count", "unknown_tokens", "first_unknown", "verdict"
    )


def save_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the word model to a single text file and read back its header and term lines."""
    model_file = Location(spark, new_scratch_path(spark, "export")) / "model.txt"
    word_model(spark, data_dir).export_text(model_file.path)
    header_lines = enumerate(model_file.first_lines(len(HEADER_FIELDS)), start=1)
    header_df = create_small_df(
        spark,
        ((line_no, "", float(line), None) for line_no, line in header_lines),
        "header_line int, term string, header_value double, term_line string",
    )
    terms_df = term_lines(spark.read.text(model_file.pattern).toDF("line"))
    return header_df.unionByName(
        terms_df.selectExpr("0 AS header_line", "term", "line AS term_line"),
        allowMissingColumns=True,
    )


def read_mail_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ham, spam and inbox folders into a mail table, labeled by folder."""
    root = unpack_mail_files(spark, data_dir)
    folder_labels = {
        f"{root}/{HAM}": HAM,
        f"{root}/{SPAM}": SPAM,
        f"{root}/{INBOX}": None,
    }
    return import_folders(spark, folder_labels, new_scratch_path(spark, "mail"))


def word_folders_to_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text model file from the ham and spam folders and classify the inbox folder with it."""
    root = unpack_mail_files(spark, data_dir)
    model_path = f"{new_scratch_path(spark, 'export')}/model.txt"
    jobs.build_word_model(
        spark,
        model_path,
        ham_folder=f"{root}/{HAM}",
        spam_folder=f"{root}/{SPAM}",
        as_text=True,
    )
    verdicts_df = jobs.classify_with_word_model(
        spark, model_path, new_scratch_path(spark, "verdicts"), folder=f"{root}/{INBOX}"
    )
    return verdicts_df.selectExpr(
        "msg_id AS file_path", "subject", "log_spam", "log_ham", "verdict"
    )


def mixed_charset_folders_to_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on and classify folders of UTF-8 and Latin-1 files, preserving accented characters."""
    root = unpack_mail_files(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    ham_dir, spam_dir, inbox_dir = (f"{root}/{name}" for name in (HAM, SPAM, INBOX))
    jobs.build_word_model(
        spark,
        model_path,
        ham_folder=ham_dir,
        spam_folder=spam_dir,
        charsets=MAIL_CHARSETS,
    )
    output_path = new_scratch_path(spark, "verdicts")
    verdicts_df = jobs.classify_with_word_model(
        spark,
        model_path,
        output_path,
        folder=[ham_dir, spam_dir, inbox_dir],
        charsets=MAIL_CHARSETS,
    )
    label_expr = f"nullif(substring_index(msg_id, '/', 1), '{INBOX}') AS label"
    return verdicts_df.selectExpr(
        "msg_id AS file_path",
        label_expr,
        "charset",
        "subject",
        "log_spam",
        "log_ham",
        "verdict",
    )


def classify_message_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every archived file with both saved models, using explicit file paths as input."""
    root = f"{unpack_mail_files(spark, data_dir)}/"
    paths_df = read_table(spark, data_dir, "mail_files").select(
        F.concat(F.lit(root), "file_path")
    )
    word_verdicts_df = jobs.classify_with_word_model(
        spark,
        fit_and_save_word_model(spark, data_dir),
        new_scratch_path(spark, "verdicts"),
        files=paths_df,
    ).withColumnsRenamed({"subject": "word_subject", "verdict": "word_verdict"})
    hashed_verdicts_df = classify_with_hashed_model(
        spark,
        fit_and_save_hashed_model(spark, data_dir),
        new_scratch_path(spark, "verdicts"),
        files=paths_df,
    ).selectExpr(
        "msg_id", "subject AS hashed_subject", "prediction", "verdict AS hashed_verdict"
    )
    file_path = F.substr("msg_id", F.lit(len(root) + 1)).alias("file_path")
    return (
        word_verdicts_df.join(hashed_verdicts_df, "msg_id")
        .select(file_path, "*")
        .drop("msg_id")
    )


def misread_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages where the word classifier's parsed subject differs from the displayed one."""
    inbox_df = read_table(spark, data_dir, "inbox_mail")
    return find_misparsed_messages(word_model(spark, data_dir), inbox_df)


def route_mail_by_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming mail by verdict and day, stopping and resuming once, and summarize the output."""
    model = word_model(spark, data_dir)
    inbox_df = read_table(spark, data_dir, "inbox_mail")
    output_path = new_scratch_path(spark, "routed-mail")
    route_mail(model, inbox_df, output_path, days_per_step=1, max_steps=1)
    route_mail(model, inbox_df, output_path, days_per_step=31)
    return (
        read_published(spark, output_path, MESSAGES_TABLE)
        .groupBy("folder", "received_on")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT mailbox_id) AS mailbox_count"),
            F.expr("ifnull(sum(octet_length(raw)), 0) AS raw_bytes"),
        )
    )


def classify_text_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unlabeled documents by their full text, treating low quality as the spam class."""
    label_expr = F.expr(
        f"CASE quality WHEN 0 THEN '{SPAM}' WHEN 1 THEN '{HAM}' END AS label"
    )
    documents_df, labels_df = read_tables(spark, data_dir, "documents", "labels")
    # Use a sort-merge join: both tables grow together, and scoring reuses the doc_id partitioning.
    texts_df = documents_df.join(
        labels_df.select("doc_id", label_expr).hint("merge"), "doc_id", "left"
    )
    return classify_texts(
        texts_df, id_column="doc_id", text_column="text", label_column="label"
    )


def _build(spark: SparkSession, data_dir: str, compat: bool) -> DataFrame:
    input_path = table_path(data_dir, "labeled_mail")
    result = jobs.build_word_model(
        spark, new_scratch_path(spark, "model"), table=input_path, compat=compat
    )
    terms_df = result.model.terms.select("term", "spam_count", "ham_count")
    return result.model.with_stats(terms_df).withColumn(
        "accuracy", F.lit(result.accuracy)
    )


def _classify_inbox(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    unknown: jobs.UnknownPolicy = "score",
) -> DataFrame:
    output_path = new_scratch_path(spark, "verdicts")
    input_path = table_path(data_dir, "inbox_mail")
    return jobs.classify_with_word_model(
        spark, model_path, output_path, table=input_path, unknown=unknown
    )
