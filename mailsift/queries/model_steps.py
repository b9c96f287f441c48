"""One query per step from features to verdict, for inspecting a model's intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.evaluation.validation import score_training_records
from mailsift.functions.verdicts import encode_label, margin
from mailsift.labels import CLASSES
from mailsift.models.hashed import HashedModel
from mailsift.models.word import RECORD_KEY
from mailsift.models.word_sets import with_priors
from mailsift.operators.counting import (
    count_terms,
    explode_tokens,
    vocab_size_aggregates,
)
from mailsift.operators.metrics import compute_confusion_matrix, is_correct
from mailsift.operators.model_files import model_terms
from mailsift.plans import VERDICTS_TABLE
from mailsift.plans.hashed import build_hashed_model
from mailsift.queries.shared import (
    corpus_records,
    corpus_subjects,
    read_inbox_records,
    fit_and_save_hashed_model,
    word_model,
)
from mailsift.sources.scratch import new_scratch_path, stage
from mailsift.sources.snapshots import publish_table
from mailsift.sources.tables import read_table, create_small_df, table_path


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term per class."""
    tokens = explode_tokens(corpus_records(spark, data_dir))
    return tokens.groupBy("label", "term").agg(F.count("*").alias("occurrences"))


def merge_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per term with its spam and ham counts, using 0 for a missing count."""
    return count_terms(corpus_records(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct terms across both classes."""
    return explode_tokens(corpus_records(spark, data_dir)).select("term").distinct()


def class_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct terms in spam, in ham and overall."""
    return merge_class_counts(spark, data_dir).agg(*vocab_size_aggregates())


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word model's priors as each class's share of the distinct terms."""
    return with_priors(class_vocabulary_size(spark, data_dir)).select("p_spam", "p_ham")


def term_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed weight of each term per class."""
    return (
        word_model(spark, data_dir)
        .with_weights()
        .select("term", "spam_weight", "ham_weight")
    )


def lookup_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up both class counts for each incoming subject token; unknown tokens get 0."""
    tokens = read_inbox_records(spark, data_dir).selectExpr(
        "msg_id", "posexplode_outer(tokens) AS (position, term)"
    )
    token_counts = word_model(spark, data_dir).lookup.attach(
        tokens.filter("term IS NOT NULL")
    )
    return token_counts.select(
        "msg_id", "position", "term", "spam_count", "ham_count"
    ).fillna(0)


def attach_model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming message's token count with the model's vocabulary sizes and priors."""
    messages = read_inbox_records(spark, data_dir).selectExpr(
        "msg_id", "array_size(tokens) token_count"
    )
    return word_model(spark, data_dir).with_stats(messages)


def message_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spam and ham log scores for each training record."""
    scored = score_training_records(read_table(spark, data_dir, "labeled_mail"))
    return scored.select(*RECORD_KEY, "label", "log_spam", "log_ham")


def decide_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin and resulting verdict for each incoming message."""
    scored = word_model(spark, data_dir).score(
        read_inbox_records(spark, data_dir).drop("subject")
    )
    return scored.select("msg_id", margin().alias("margin"), "verdict")


def write_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish incoming subjects with their numeric predictions and verdicts, and read them back."""
    verdicts = word_model(spark, data_dir).score(read_inbox_records(spark, data_dir))
    predictions = verdicts.select(
        "msg_id", "subject", encode_label("verdict").alias("prediction"), "verdict"
    )
    return publish_table(
        predictions, new_scratch_path(spark, "verdicts"), VERDICTS_TABLE
    )


def correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training records that the word model classifies correctly."""
    scored = score_training_records(read_table(spark, data_dir, "labeled_mail"))
    return scored.filter(is_correct()).select(*RECORD_KEY, "label")


def training_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word model's accuracy on its training set, as a fraction."""
    counts = compute_confusion_matrix(
        score_training_records(read_table(spark, data_dir, "labeled_mail"))
    )
    return counts.selectExpr(
        "tp + fn + fp + tn AS records", "tp + tn AS correct", "accuracy"
    )


def dedup_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the terms of each model file, valid or not, keeping each term's last counts."""
    return model_terms(read_table(spark, data_dir, "model_files"))


def save_hashed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the hashed model and return its stored hyperparameters and totals per class."""
    model = HashedModel.load(spark, fit_and_save_hashed_model(spark, data_dir))
    rows = (
        (
            c,
            model.features.buckets,
            model.smoothing,
            model.subjects[c],
            sum(model.occurrences[c]),
        )
        for c in CLASSES
    )
    schema = (
        "label string, buckets int, smoothing double, subjects bigint, words bigint"
    )
    return create_small_df(spark, rows, schema)


def load_hashed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved hashed model and return each bucket's spam-to-ham log-likelihood ratio."""
    weights = HashedModel.load(
        spark, fit_and_save_hashed_model(spark, data_dir)
    ).parameters(spark)
    log_likelihood_ratio = F.expr(
        "sum(IF(label = 'spam', log_weight, -log_weight)) AS spam_pull"
    )
    return weights.groupBy("bucket").agg(log_likelihood_ratio)


def predict_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric label and hashed model prediction for each distinct training subject."""
    subjects = stage(corpus_subjects(spark, data_dir), "subjects")
    scored = HashedModel.fit(subjects).score(subjects)
    return scored.select("subject", encode_label("label").alias("label"), "prediction")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hashed model's accuracy on held-out subjects, as a percentage."""
    input_path = table_path(data_dir, "labeled_mail")
    build_result = build_hashed_model(
        spark, new_scratch_path(spark, "model"), table=input_path
    )
    return create_small_df(spark, [(build_result.accuracy_pct,)], "accuracy_pct double")
