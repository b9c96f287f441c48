"""Compare classifiers: word vs. hashed, default vs. compat, and mailbox-assigned vs. global."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions import hashed_subjects, word_subjects
from mailsift.functions.text import tokenize
from mailsift.functions.verdicts import spam_if
from mailsift.models.assigned import score_by_mailbox
from mailsift.models.hashed import HashedFeatures, HashedModel
from mailsift.models.word import WordModel
from mailsift.operators.metrics import (
    CONFUSION_COLUMNS,
    area_under_roc,
    confusion_aggregates,
    with_accuracy,
    with_precision_and_recall,
)
from mailsift.operators.records import (
    deduplicate_messages,
    extract_distinct_subjects,
    filter_labeled,
    build_training_records,
    build_incoming_records,
    strip_bodies,
)
from mailsift.sources.scratch import stage

CLASSIFIERS = ("word", "word_compat", "hashed", "hashed_compat")

ALL_DOMAINS = "(all)"
NO_DOMAIN = "(none)"

_IS_SPAM = "verdict = 'spam'"


def trim_distinct_messages(inbox: DataFrame) -> DataFrame:
    """Return deduplicated messages, trimmed to the lines that any classifier may read."""
    return deduplicate_messages(strip_bodies(inbox.select("msg_id", "raw")))


def classify_with_all(labeled_mail: DataFrame, messages: DataFrame) -> DataFrame:
    """Train all four classifiers and replace ``raw`` in deduplicated messages with their verdicts.

    ``underflowed`` flags messages whose compat word scores both underflowed to 0. The corpus is
    read once, and the models are applied in sequence to avoid joining their verdicts.
    """
    corpus = stage(
        strip_bodies(filter_labeled(labeled_mail).select("label", "raw")), "corpus"
    )
    # Keep verdicts as booleans until the end: they are far cheaper to pass through the word models.
    for name, compat in (("hashed", False), ("hashed_compat", True)):
        model = HashedModel.fit(
            extract_distinct_subjects(corpus, compat), HashedFeatures(compat=compat)
        )
        subjects = messages.withColumn(
            "subject", hashed_subjects.extract_first_subject("raw", compat)
        )
        messages = model.score(subjects).selectExpr(
            *messages.columns, f"{_IS_SPAM} AS {name}"
        )

    passthrough_cols = messages.drop("raw").columns
    word_model, compat_model = (
        WordModel.fit(build_training_records(corpus, c), c) for c in (False, True)
    )
    records = messages.select(
        *passthrough_cols,
        tokenize(word_subjects.first_subject("raw")).alias("tokens"),
        word_subjects.compat_first_subject("raw").alias("subject"),
    )
    word_scored = word_model.score(records).selectExpr(
        *passthrough_cols, "subject", f"{_IS_SPAM} AS word"
    )
    all_scored = compat_model.score(
        build_incoming_records(word_scored, compat=True).drop("subject")
    ).selectExpr(
        *passthrough_cols,
        "word",
        f"{_IS_SPAM} AS word_compat",
        "score_spam + score_ham = 0 AS underflowed",
    )
    return all_scored.withColumns({name: spam_if(F.col(name)) for name in CLASSIFIERS})


def compute_classifier_metrics(verdicts: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics per classifier, given verdicts with a ``label``."""
    counts = (
        verdicts.unpivot("label", list(CLASSIFIERS), "classifier", "verdict")
        .groupBy("classifier")
        .agg(*confusion_aggregates(), F.expr("count_if(verdict IS NULL) AS unscored"))
    )
    all_classifiers = verdicts.sparkSession.range(1).select(
        F.explode(F.lit(list(CLASSIFIERS))).alias("classifier")
    )
    filled_counts = all_classifiers.join(counts, "classifier", "left").fillna(0)
    return with_precision_and_recall(
        with_accuracy(filled_counts).select(
            "classifier", *CONFUSION_COLUMNS, "accuracy", "unscored"
        )
    )


def compute_classifier_agreement(verdicts: DataFrame) -> DataFrame:
    """Count messages per combination of the four verdicts, reporting null verdicts as "none"."""
    verdict_cols = (
        F.expr(f"ifnull({name}, 'none') AS {name}_verdict") for name in CLASSIFIERS
    )
    return verdicts.groupBy(*verdict_cols).agg(
        F.expr("count(*) AS messages"),
        F.expr("count_if(underflowed) AS underflowed"),
        F.expr("min(msg_id) AS example_id"),
    )


def compare_assigned_to_global(
    global_model: WordModel,
    eval_mail: DataFrame,
    mailboxes: DataFrame,
    model_files: DataFrame,
) -> DataFrame:
    """Compare each model file's accuracy with ``global_model`` on its mailboxes' labelled mail."""
    messages = eval_mail.select("msg_id", "mailbox_id", "label", "tokens")
    global_scored = global_model.score(messages, keep_tokens=True).selectExpr(
        *messages.columns, "verdict = label AS global_is_right"
    )
    return (
        score_by_mailbox(global_scored, mailboxes, model_files)
        .filter("status = 'ok'")
        .groupBy("model_id")
        .agg(
            F.expr("count(*) AS judged_messages"),
            F.expr("avg(int(verdict = label)) AS accuracy"),
            F.expr("avg(int(global_is_right)) AS global_accuracy"),
        )
    )


def auc_by_domain(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of ``margin`` per ``mail_domain`` and across all domains."""
    groups = F.array(F.coalesce("mail_domain", F.lit(NO_DOMAIN)), F.lit(ALL_DOMAINS))
    auc = area_under_roc(
        scored.withColumn("mail_domain", F.explode(groups)), ["mail_domain"]
    )
    return auc.withColumnsRenamed({"spam": "reported_spam", "ham": "reported_ham"})
