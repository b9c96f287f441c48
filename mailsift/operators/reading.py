"""Count a job's input messages with observed metrics to avoid an extra scan."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from mailsift.functions import hashed_subjects
from mailsift.labels import CLASSES
from mailsift.operators.records import (
    resolve_label_conflict,
    filter_labeled,
    build_training_records,
)
from mailsift.sources.charsets import CharsetNames, Charsets
from mailsift.sources.scratch import stage

# Charset name reported for files that none of the given charsets can decode.
MALFORMED = "malformed"

# Message counts keyed by class or folder, then by charset.
CharsetCounts = dict[str, dict[str, int]]


class MessageCounter:
    """Stages training data from labelled mail and counts the source messages.

    Counts are observed in the write tasks, which Spark counts exactly once, whereas a retried
    shuffle map task would be counted again. Each instance supports a single staging call.
    """

    def __init__(self, charsets: CharsetNames = None):
        self._by_charset = bool(charsets)
        names = (*Charsets.of(charsets).names, None) if charsets else (None,)
        self._kinds = {
            f"_read_{i}": key for i, key in enumerate(product(CLASSES, names))
        }
        self._observation = Observation()

    def stage_records(self, mail: DataFrame, compat: bool) -> DataFrame:
        """Stage the output of ``build_training_records`` for the word classifier."""
        observed = filter_labeled(mail).observe(self._observation, *self._counts())
        return stage(build_training_records(observed, compat), "records")

    def stage_subjects(self, mail: DataFrame, compat: bool) -> DataFrame:
        """Stage the same rows as ``extract_distinct_subjects`` for the hashed classifier."""
        subjects = F.coalesce(
            hashed_subjects.extract_subjects("raw", compat), F.array()
        )
        # Append a null sentinel subject to every message so the null group counts all messages.
        exploded = filter_labeled(mail).withColumn(
            "subject", F.explode(F.array_append(subjects, None))
        )
        groups = exploded.groupBy("subject").agg(
            *self._counts(), resolve_label_conflict()
        )
        totals = (
            F.sum(F.when(F.isnull("subject"), F.col(c))).alias(c) for c in self._kinds
        )
        observed = groups.observe(self._observation, *totals)
        return stage(
            observed.filter("subject IS NOT NULL").select("subject", "label"),
            "subjects",
        )

    def by_class(self) -> dict[str, int]:
        """Return the message count per class."""
        counts = list(self._found())
        return {
            c: sum(count for label, _, count in counts if label == c) for c in CLASSES
        }

    def by_charset(self) -> CharsetCounts:
        """Return message counts per class and charset, or ``{}`` if no charsets were given."""
        return _nest_counts(self._found()) if self._by_charset else {}

    def _counts(self) -> list[Column]:
        def matches(label: str, charset: str | None) -> Column:
            in_class = F.col("label") == label
            return (
                in_class & F.col("charset").eqNullSafe(charset)
                if self._by_charset
                else in_class
            )

        return [
            F.count_if(matches(*key)).alias(name) for name, key in self._kinds.items()
        ]

    def _found(self) -> Iterable[tuple[str, str | None, int]]:
        metrics = self._observation.get
        return ((*key, metrics.get(name) or 0) for name, key in self._kinds.items())


def count_charsets_by_folder(verdicts: DataFrame) -> CharsetCounts:
    """Count verdicts by the folder and charset of their source file."""
    folder = F.substring_index("msg_id", "/", 1)
    return _nest_counts(verdicts.groupBy(folder, "charset").count().collect())


def _nest_counts(counts: Iterable[tuple[str, str | None, int]]) -> CharsetCounts:
    nested = defaultdict(Counter)
    for group, charset, count in counts:
        nested[group][charset or MALFORMED] = count
    return {group: dict(+charset_counts) for group, charset_counts in nested.items()}
