"""Estimate the word model's accuracy using only labelled mail.

Term counts are additive, so there is no need to train a model per fold, week or message.
Each method counts the corpus once and derives all of its models from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.times import week_start
from mailsift.functions.word_subjects import compat_training_tokens
from mailsift.labels import CLASSES
from mailsift.models.word import RECORD_KEY, WordModel
from mailsift.models.word_sets import RULES_FROM_COLUMNS, WordModelSet, with_priors
from mailsift.operators.counting import count_terms
from mailsift.operators.metrics import (
    CONFUSION_COLUMNS,
    accuracy,
    compute_confusion_matrix,
    confusion_aggregates,
    is_correct,
    with_accuracy,
)
from mailsift.operators.records import (
    filter_labeled,
    extract_subject_lines,
    build_training_records,
)
from mailsift.operators.sampling import TEST, TRAIN, filter_split
from mailsift.operators.scoring import finalize_scores, with_verdict
from mailsift.sources.scratch import stage


def score_training_records(mail: DataFrame) -> DataFrame:
    """Fit a model and return its training records with scores and verdicts."""
    records = stage(
        build_training_records(mail.select("msg_id", "label", "raw")), "records"
    )
    return WordModel.fit(records).score_training_records(records)


def compute_training_confusion(mail: DataFrame) -> DataFrame:
    """Compute the training set confusion matrix for each ``rule_set`` (default and compat)."""
    lines = extract_subject_lines(
        filter_labeled(mail).select("msg_id", "label", "raw")
    ).select(
        "msg_id",
        F.col("line_no").alias("record_no"),
        "label",
        F.col("tokens").alias("default_tokens"),
        compat_training_tokens("line").alias("compat_tokens"),
    )
    lines = stage(lines, "records")

    def evaluate_rule_set(rule_set: str) -> DataFrame:
        records = lines.selectExpr(*RECORD_KEY, "label", f"{rule_set}_tokens AS tokens")
        model = WordModel.fit(records, compat=rule_set == "compat")
        counts = compute_confusion_matrix(model.score_training_records(records))
        return counts.select(F.lit(rule_set).alias("rule_set"), "*")

    return evaluate_rule_set("default").unionByName(evaluate_rule_set("compat"))


def evaluate_holdout(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit on the training set, score every record, and add the test set ``accuracy``.

    The ``side`` column assigns each record to the training or test set.
    """
    records = stage(records, "split")
    scored = stage(
        WordModel.fit(filter_split(records, TRAIN)).score(records, [*keys, "side"]),
        "scored",
    )
    return scored.withColumn(
        "accuracy", F.lit(accuracy(filter_split(scored, TEST))).cast("double")
    )


def cross_validate(mail: DataFrame, num_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation and return confusion counts per ``fold``.

    Folds are assigned by ``msg_id``, so all records of a message are in the same fold. Folds
    whose model is missing a class are omitted from the result.
    """
    fold = F.pmod("msg_id", F.lit(num_folds)).cast("int").alias("fold")
    records = stage(
        build_training_records(mail.select("msg_id", "label", fold, "raw")), "records"
    )
    counts = count_terms(records, "fold", count_records=True)
    scored = WordModelSet.leaving_out(counts, "fold", num_folds).score(
        records, RECORD_KEY
    )
    return compute_confusion_matrix(scored, "fold", "vocab_size").filter(
        "accuracy IS NOT NULL"
    )


def weekly_backtest(mail: DataFrame) -> DataFrame:
    """Return confusion counts per ``week_start``, using a model trained on all earlier weeks."""
    week = week_start("received_at").alias("week_start")
    records = stage(
        build_training_records(mail.select("msg_id", "label", week, "raw")), "records"
    )
    counts = count_terms(records, "week_start", count_records=True)
    weekly_metrics = (
        WordModelSet.as_of(counts, "week_start")
        .score(records, RECORD_KEY)
        .groupBy("week_start", "vocab_size")
        .agg(*confusion_aggregates(), F.expr("count(*) AS records"))
        .selectExpr(
            "week_start",
            # An unpartitioned window is safe here because there is only one row per week.
            "sum(records) OVER (ORDER BY week_start) - records AS train_records",
            "vocab_size",
            *CONFUSION_COLUMNS,
        )
    )
    return with_accuracy(weekly_metrics).filter("accuracy IS NOT NULL")


def leave_one_out(mail: DataFrame) -> DataFrame:
    """Score each message's first subject with a model trained on all other messages.

    ``suspect`` flags verdicts that disagree with the label. Each message's own occurrences are
    subtracted from the term counts, and terms that drop to zero are excluded from the
    vocabulary sizes.
    """
    records = stage(
        build_training_records(mail.select("msg_id", "label", "raw")), "records"
    )
    model = WordModel.over(stage(count_terms(records), "terms"))
    message_terms = (
        records.repartition("msg_id")
        .selectExpr("msg_id", "label", "record_no", "explode_outer(tokens) AS term")
        .groupBy("msg_id", "label", "term")
        .agg(
            F.expr("count(term) AS own"),
            F.expr("count(term) FILTER (WHERE record_no = 0) AS scored"),
        )
    )
    adjusted_counts = model.lookup.attach(message_terms).withColumns(
        {
            f"{c}_count": F.expr(f"{c}_count - IF(label = '{c}', own, 0)")
            for c in CLASSES
        }
    )

    stats = model.stats
    messages = adjusted_counts.groupBy("msg_id", "label").agg(
        F.expr(
            f"{stats.spam_terms} - count_if(label = 'spam' AND spam_count = 0) AS spam_terms"
        ),
        F.expr(
            f"{stats.ham_terms} - count_if(label = 'ham' AND ham_count = 0) AS ham_terms"
        ),
        F.expr(
            f"{stats.vocab_size} - count_if(spam_count + ham_count = 0) AS vocab_size"
        ),
        F.expr("sum(scored) AS token_count"),
        *(
            F.expr(f"sum(scored * {rule.weight}) AS {n}")
            for n, rule in RULES_FROM_COLUMNS.items()
        ),
    )
    scores = finalize_scores(with_priors(messages), RULES_FROM_COLUMNS)
    verdicts = with_verdict(scores.select("msg_id", "label", "log_spam", "log_ham"))
    return verdicts.withColumn("suspect", ~is_correct())
