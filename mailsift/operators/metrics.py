"""Classification metrics. Spam is the positive class; ratios with a zero denominator are null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.operators.ordering import with_running_totals

CONFUSION_COLUMNS = ("tp", "fn", "fp", "tn")


def is_correct() -> Column:
    """Return whether a row's ``verdict`` equals its ``label``."""
    return F.expr("verdict = label")


def accuracy(scored: DataFrame) -> float | None:
    """Return the fraction of rows whose verdict equals their label."""
    return scored.agg(F.avg(is_correct().cast("double"))).first()[0]


def confusion_aggregates() -> list[Column]:
    """Return aggregates for the confusion matrix of ``label`` against ``verdict``."""
    return [
        F.expr("count_if(label = 'spam' AND verdict = 'spam') AS tp"),
        F.expr("count_if(label = 'spam' AND verdict = 'ham') AS fn"),
        F.expr("count_if(label = 'ham' AND verdict = 'spam') AS fp"),
        F.expr("count_if(label = 'ham' AND verdict = 'ham') AS tn"),
    ]


def compute_confusion_matrix(scored: DataFrame, *by: str) -> DataFrame:
    """Compute ``tp, fn, fp, tn`` and ``accuracy`` per group, ignoring rows without a verdict."""
    return with_accuracy(scored.groupBy(*by).agg(*confusion_aggregates()))


def with_accuracy(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` to confusion matrix counts."""
    return counts.selectExpr("*", "try_divide(tp + tn, tp + fn + fp + tn) AS accuracy")


def with_precision_and_recall(counts: DataFrame) -> DataFrame:
    """Add ``spam_precision``, ``spam_recall`` and ``f1`` to confusion matrix counts."""
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS spam_precision",
        "try_divide(tp, tp + fn) AS spam_recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def margin_histogram(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``spam`` labels, ``ham`` labels and total ``messages`` per distinct ``margin``."""
    return (
        scored.filter("margin IS NOT NULL")
        .groupBy(*by, "margin")
        .agg(
            F.expr("count_if(label = 'spam') AS spam"),
            F.expr("count_if(label = 'ham') AS ham"),
            F.expr("count(*) AS messages"),
        )
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute the ROC curve, flagging margins at or above each ``threshold`` as spam.

    Here and in the functions below, ``scored`` has a ``label`` and a ``margin`` rounded to six
    decimals.
    """
    flagged = _cumulative_margin_histogram(scored, ["spam", "ham"]).selectExpr(
        "*", "spam_before + spam AS tp", "ham_before + ham AS fp"
    )
    return flagged.selectExpr(
        "margin AS threshold",
        "tp",
        "fp",
        "try_divide(tp, spam_total) AS spam_recall",
        "try_divide(fp, ham_total) AS ham_loss",
        "try_divide(tp, tp + fp) AS spam_precision",
    )


def area_under_roc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC per group. Tied spam-ham pairs count as half."""
    return (
        _cumulative_margin_histogram(scored, ["spam"], by)
        .groupBy(*by)
        .agg(
            F.expr("sum(spam) AS spam"),
            F.expr("sum(ham) AS ham"),
            F.expr("sum(ham * (spam_before + spam / 2)) AS ordered_pairs"),
        )
        .selectExpr(
            *by, "spam", "ham", "try_divide(ordered_pairs, double(spam) * ham) AS auc"
        )
    )


def find_thresholds_at_fpr(
    scored: DataFrame, budgets_per_mille: Sequence[int]
) -> DataFrame:
    """Find the lowest threshold that keeps the false positive rate within each budget.

    Margins strictly above the threshold are flagged. Rows with a null label do not affect the
    thresholds, but are included in ``flagged``.
    """
    budgets = F.explode(F.lit(list(budgets_per_mille))).alias("budget_per_mille")
    return (
        _cumulative_margin_histogram(scored, ["spam", "ham", "messages"])
        .select("*", budgets)
        .filter(
            "ham_total * budget_per_mille DIV 1000 BETWEEN ham_before AND ham_before + ham - 1"
        )
        .selectExpr(
            "budget_per_mille",
            "margin AS threshold",
            "ham_before AS ham_lost",
            "spam_before AS spam_caught",
            "messages_before AS flagged",
        )
    )


def _cumulative_margin_histogram(
    scored: DataFrame, sum_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the margin histogram with running totals in descending margin order."""
    # Each block spans a margin range of 0.1, so it has at most 100,000 distinct rounded margins.
    block = F.expr("floor(-10 * margin)")
    return with_running_totals(
        margin_histogram(scored, by), block, [F.desc("margin")], sum_cols, by
    )
