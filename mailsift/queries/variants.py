"""Queries that apply alternative classifiers and training strategies to the same subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailsift.models import retraining
from mailsift.models.bayes import (
    BERNOULLI_CONFIG,
    MULTINOMIAL_CONFIG,
    BayesModel,
    BayesConfig,
)
from mailsift.models.domains import DomainModels
from mailsift.models.logistic import LogisticModel
from mailsift.operators.lookup import Lookup
from mailsift.plans import VERDICTS_TABLE, selection
from mailsift.queries.shared import (
    corpus_records,
    corpus_subjects,
    read_inbox_records,
    word_model,
)
from mailsift.sources.scratch import new_scratch_path, stage
from mailsift.sources.snapshots import publish_table
from mailsift.sources.tables import read_table

_SCORES = ("log_spam", "log_ham", "verdict")


def textbook_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with standard multinomial naive Bayes on exact words."""
    return _train_and_classify(spark, data_dir, MULTINOMIAL_CONFIG)


def presence_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify with Bernoulli naive Bayes, which uses word presence and ignores frequency."""
    return _train_and_classify(spark, data_dir, BERNOULLI_CONFIG)


def logistic_hashed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incoming message's spam probability with logistic regression on hashed words."""
    model_path = new_scratch_path(spark, "model")
    LogisticModel.fit(corpus_subjects(spark, data_dir)).save(spark, model_path)
    scored_df = LogisticModel.load(spark, model_path).classify(
        read_table(spark, data_dir, "inbox_mail")
    )
    return scored_df.select("msg_id", "spam_probability", "verdict")


def tuned_subject_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best candidate classifier on held-out labeled mail and score the inbox with it."""
    model_path = new_scratch_path(spark, "model")
    results_path = new_scratch_path(spark, "candidates")
    selection.build_best_model(
        read_table(spark, data_dir, "labeled_mail"), model_path, results_path
    )
    inbox_df = read_table(spark, data_dir, "inbox_mail").select("msg_id", "raw")
    scored_df = selection.spam_scores(BayesModel.load(spark, model_path), inbox_df)
    return scored_df.select("msg_id", "spam_score", "verdict")


def select_terms_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square feature selection on term presence and save a model of the selected terms."""
    labeled_df = read_table(spark, data_dir, "labeled_mail")
    return selection.select_terms(labeled_df, new_scratch_path(spark, "model"))


def word_models_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message with its customer domain's model, falling back to the global model."""
    mailboxes_df = read_table(spark, data_dir, "mailboxes").select(
        "mailbox_id", "mail_domain"
    )
    domain_lookup = Lookup.measured(mailboxes_df, "mailbox_id")
    records_df = domain_lookup.attach(corpus_records(spark, data_dir, "mailbox_id"))
    models = DomainModels.fit(records_df, new_scratch_path(spark, "models"))
    messages_df = domain_lookup.attach(
        read_inbox_records(spark, data_dir, "mailbox_id").drop("subject")
    )
    verdicts_df = models.score(messages_df).select(
        "msg_id", "mail_domain", "model_used", *_SCORES
    )
    return publish_table(
        verdicts_df, new_scratch_path(spark, "verdicts"), VERDICTS_TABLE
    )


def self_training_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adapt the word model to incoming mail by self-training on high-confidence predictions."""
    messages_df = stage(read_inbox_records(spark, data_dir).drop("subject"), "messages")
    result = retraining.self_train(word_model(spark, data_dir), messages_df)
    result.model.save(
        new_scratch_path(spark, "model"), labels_changed=result.labels_changed
    )
    return result.score(messages_df).select("msg_id", "provisional_label", *_SCORES)


def train_on_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the word model with misclassified records upweighted and return per-round metrics."""
    model, history_df = retraining.train_on_errors(corpus_records(spark, data_dir))
    model.save(new_scratch_path(spark, "model"))
    return history_df


def _train_and_classify(
    spark: SparkSession, data_dir: str, recipe: BayesConfig
) -> DataFrame:
    model = BayesModel.fit(
        corpus_records(spark, data_dir), recipe, new_scratch_path(spark, "model")
    )
    inbox_df = read_table(spark, data_dir, "inbox_mail").select("msg_id", "raw")
    return model.classify(inbox_df).select("msg_id", *_SCORES)
