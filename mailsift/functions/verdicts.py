"""Convert scores to verdicts. A null score yields a null verdict."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.labels import HAM, SPAM, UNSORTED

# Log scores within this tolerance are tied, regardless of floating-point summation order.
TIE_TOLERANCE = 1e-9


def spam_if(condition: Column) -> Column:
    """Return spam if the condition is true, ham if it is false, and null if it is null."""
    return F.when(condition, SPAM).when(~condition, HAM)


def margin() -> Column:
    """Return the margin of a scored row: ``log_spam`` minus ``log_ham``."""
    return F.expr("log_spam - log_ham")


def verdict_from_margin(score_margin: Column) -> Column:
    """Convert a margin to a verdict. Ties resolve to ham because false positives cost more."""
    return spam_if(score_margin > TIE_TOLERANCE)


def round_score(score: Column) -> Column:
    """Round a score to six decimal places for grouping and ranking."""
    return score.cast("decimal(18,6)")


def encode_label(label: Column | str) -> Column:
    """Encode spam as 1.0 and ham as 0.0."""
    column = F.col(label) if isinstance(label, str) else label
    return (column == SPAM).cast("double")


def folder_for(verdict: Column | str) -> Column:
    """Return the destination folder for a verdict, or ``UNSORTED`` if the verdict is null."""
    return F.coalesce(verdict, F.lit(UNSORTED))


def sigmoid(score_margin: Column) -> Column:
    """Map log odds to a number between 0 and 1."""
    return 1 / (1 + F.exp(-score_margin))
