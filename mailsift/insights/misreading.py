"""Detect mismatches between the subject the word classifier parses and the one the recipient sees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.shown_subjects import shown_subject
from mailsift.functions.text import tokenize
from mailsift.functions.word_subjects import first_subject
from mailsift.models.word import WordModel
from mailsift.operators.records import deduplicate_messages


def find_misparsed_messages(model: WordModel, mail: DataFrame) -> DataFrame:
    """Find distinct messages whose ``read_subject`` and ``shown_subject`` tokenize differently.

    Mismatches come from folded, encoded or nonstandard headers and decoy lines, which spam can
    use to evade the filter. ``read_verdict`` and ``shown_verdict`` show whether the verdict changes.
    Each is null when its subject is null. Only mismatched messages are shuffled and scored.
    """
    subjects = F.struct(
        first_subject("raw").alias("read_subject"),
        shown_subject("raw").alias("shown_subject"),
    )
    read_col = F.col("read_subject")
    shown_col = F.col("shown_subject")
    is_mismatch = ~read_col.eqNullSafe(shown_col) & ~tokenize(read_col).eqNullSafe(
        tokenize(shown_col)
    )
    # The generator blocks predicate pushdown, which would make Spark extract the subjects again.
    messages = deduplicate_messages(
        mail.select("msg_id", F.inline(F.array(subjects))).filter(is_mismatch)
    )
    for prefix in ("read", "shown"):
        scored = model.score(
            messages.withColumn("tokens", tokenize(f"{prefix}_subject"))
        )
        messages = scored.select(
            *messages.columns, F.col("verdict").alias(f"{prefix}_verdict")
        )
    return messages
