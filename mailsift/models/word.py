"""Word model: a naive Bayes variant over exact (unhashed) terms.

With ``D`` the number of distinct terms in a class and ``V`` the vocabulary size::

    score = D / (D_spam + D_ham) * product over tokens of (1 + count) / (D + V)

The prior and the denominator use distinct term counts instead of the standard record and token
counts, so the scores rank messages but are not probabilities. Term counts always stay in a
DataFrame; only five summary statistics are held on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.errors import InputError, ModelError, TrainingDataError
from mailsift.functions.text import trim_blanks
from mailsift.labels import CLASSES, HAM, SPAM
from mailsift.models.storage import open_model
from mailsift.models.word_compat import count_compat_terms, add_float_scores
from mailsift.operators.counting import (
    TermCounts,
    count_terms,
    term_bytes,
    vocab_size_aggregates,
)
from mailsift.operators.lookup import Lookup, TableSize
from mailsift.operators.records import incoming_records
from mailsift.operators.scoring import (
    LinearRule,
    add_linear_scores,
    build_class_rules,
    sql_double,
    unknown_tokens,
    with_verdict,
)
from mailsift.sources.buckets import BucketSpec
from mailsift.sources.files import Location
from mailsift.sources.model_text import read_model_text, write_model_text
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import Snapshot

KIND = "word"
TERMS_TABLE = "terms"

MESSAGE_KEY = ("msg_id",)
RECORD_KEY = ("msg_id", "record_no")


def build_word_rule(
    prior: str, class_terms: str, vocab_size: str, count: str, smoothing: float = 1.0
) -> LinearRule:
    """Build a class's log-score rule from SQL expressions for its statistics and term count.

    Every token contributes the unknown-term baseline, and known terms add a count-based weight.
    """
    alpha = sql_double(smoothing)
    return LinearRule(
        bias=f"ln({prior})",
        per_token=f"ln({alpha}) - ln({class_terms} + {alpha} * {vocab_size})",
        weight=f"log1p({count} / {alpha})",
    )


@dataclass(frozen=True)
class WordStats:
    """Vocabulary sizes and class priors used in scoring."""

    spam_terms: int
    ham_terms: int
    vocab_size: int
    p_spam: float
    p_ham: float

    @classmethod
    def of_sizes(
        cls, spam_terms: int, ham_terms: int, vocab_size: int, compat: bool = False
    ) -> WordStats:
        """Derive the priors from the vocabulary sizes, using float32 for a compat model."""
        float_type = np.float32 if compat else float
        total_terms = float_type(spam_terms + ham_terms or 1)
        priors = (
            float(float_type(terms) / total_terms) for terms in (spam_terms, ham_terms)
        )
        return cls(spam_terms, ham_terms, vocab_size, *priors)

    @classmethod
    def of_counts(cls, counts: TermCounts) -> WordStats:
        """Build the statistics from the sizes recorded in ``counts``."""
        distinct_terms = counts.distinct_terms
        return cls.of_sizes(distinct_terms[SPAM], distinct_terms[HAM], counts.size.rows)

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes have terms, which scoring requires."""
        return self.spam_terms > 0 and self.ham_terms > 0

    def rule(
        self, label: str, smoothing: float = 1.0, count: str = "{label}_count"
    ) -> LinearRule:
        """Return a class's log-score rule. ``count`` is SQL for the term count in ``{label}``."""
        values = (
            getattr(self, f"p_{label}"),
            getattr(self, f"{label}_terms"),
            self.vocab_size,
        )
        return build_word_rule(
            *map(sql_double, values), count.format(label=label), smoothing
        )

    def margin_rule(
        self, smoothing: float = 1.0, count: str = "{label}_count"
    ) -> LinearRule:
        """Return the spam rule minus the ham rule."""
        return self.rule(SPAM, smoothing, count) - self.rule(HAM, smoothing, count)


STAT_COLUMNS = tuple(field.name for field in fields(WordStats))


@dataclass(frozen=True)
class WordModel:
    """Materialized term counts (``term, spam_count, ham_count``) and their statistics.

    A ``compat`` model uses legacy string handling and float32 multiplication to reproduce the
    counts and verdicts of the pre-Spark filter.
    """

    terms: DataFrame
    stats: WordStats
    size: TableSize
    compat: bool = False
    smoothing: float = 1.0

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        compat: bool = False,
        path: str | None = None,
        buckets: int = 0,
    ) -> WordModel:
        """Fit on records with ``label`` and ``tokens`` columns, and save to ``path`` if given."""
        counts = count_compat_terms(records) if compat else count_terms(records)
        return cls.from_counts(counts, compat, path, buckets=buckets)

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        compat: bool = False,
        path: str | None = None,
        smoothing: float = 1.0,
        require_both_classes: bool = True,
        buckets: int = 0,
        **metadata: Any,
    ) -> WordModel:
        """Build a model from term counts, overwriting the model at ``path`` if given.

        The counts are computed once and written directly to their destination. ``metadata``
        is saved with the settings. A model saved with an empty class cannot be reloaded.

        For a model too large to broadcast, set ``buckets`` to the desired number of scoring
        tasks. The join then shuffles only the tokens, not the terms table.
        """
        draft = _draft_of_terms(counts, path, buckets) if path else None
        terms = draft.table(TERMS_TABLE) if draft else stage(counts, TERMS_TABLE)
        model = cls.over(terms, compat, smoothing)
        if require_both_classes:
            model.checked()
        if draft:
            draft.with_info(**metadata, **model.description()).publish()
        return model

    @classmethod
    def over(
        cls, terms: DataFrame, compat: bool = False, smoothing: float = 1.0
    ) -> WordModel:
        """Build a model from term counts that are already materialized."""
        vocab_size = F.expr("ifnull(sum(spellings), 0)" if compat else "count(term)")
        sizes = terms.agg(
            *vocab_size_aggregates(), term_bytes(), vocab_size.alias("spellings")
        ).first()
        stats = WordStats.of_sizes(
            sizes.spam_terms, sizes.ham_terms, sizes.spellings, compat
        )
        return cls(
            terms,
            stats,
            TableSize(sizes.vocab_size, sizes.term_bytes),
            compat,
            smoothing,
        )

    def checked(self) -> WordModel:
        """Return this model, or raise ``TrainingDataError`` if either class has no terms."""
        if not self.stats.has_both_classes:
            raise TrainingDataError(
                "a word model needs terms in both classes, but there are "
                f"{self.stats.spam_terms} in spam and {self.stats.ham_terms} in ham"
            )
        return self

    @property
    def lookup(self) -> Lookup:
        """The term counts as a lookup table for joining to tokens."""
        return Lookup(
            self.terms.select("term", "spam_count", "ham_count"), ["term"], self.size
        )

    @property
    def rules(self) -> dict[str, LinearRule]:
        """The scoring rules for ``log_spam`` and ``log_ham``."""
        return build_class_rules(lambda label: self.stats.rule(label, self.smoothing))

    @property
    def score_columns(self) -> tuple[str, ...]:
        """The two score column names: log scores, or raw products for a compat model."""
        return tuple(
            f"{'score' if self.compat else 'log'}_{label}" for label in CLASSES
        )

    def with_stats(self, df: DataFrame) -> DataFrame:
        """Add the five model statistics as literal columns."""
        prior_type = "float" if self.compat else "double"
        return df.selectExpr(
            "*",
            *(
                f"CAST('{value!r}' AS {prior_type if name.startswith('p_') else 'bigint'}) {name}"
                for name, value in asdict(self.stats).items()
            ),
        )

    def with_weights(self) -> DataFrame:
        """Return the terms with their smoothed score factors ``spam_weight`` and ``ham_weight``."""
        alpha, stats = self.smoothing, self.stats
        return self.lookup.table.withColumns(
            {
                f"{label}_weight": (F.col(f"{label}_count") + alpha)
                / (class_terms + alpha * stats.vocab_size)
                for label, class_terms in (
                    (SPAM, stats.spam_terms),
                    (HAM, stats.ham_terms),
                )
            }
        )

    def score(
        self,
        records: DataFrame,
        keys: Sequence[str] = MESSAGE_KEY,
        extra: Sequence[Column] = (),
        keep_tokens: bool = False,
    ) -> DataFrame:
        """Add ``token_count``, the ``score_columns`` and ``verdict``; drop ``tokens`` by default.

        Unknown tokens have a count of 0, and a record without tokens is scored on the priors alone.
        See ``sum_weights`` for ``extra``.
        """
        if keep_tokens:
            records = records.selectExpr("*", "tokens AS _tokens")
        if self.compat:
            scored = add_float_scores(
                records, keys, self.lookup, asdict(self.stats), extra
            )
        else:
            scored = with_verdict(
                add_linear_scores(records, keys, self.lookup, self.rules, extra)
            )
        return scored.withColumnRenamed("_tokens", "tokens")

    def score_training_records(self, records: DataFrame) -> DataFrame:
        """Score the output of ``build_training_records``, normalizing tokens as in training."""
        if self.compat:
            records = records.withColumn("tokens", F.transform("tokens", trim_blanks))
        return self.score(records, RECORD_KEY)

    def classify(self, mail: DataFrame) -> DataFrame:
        """Classify each distinct message, replacing ``raw`` with subject, scores and verdict."""
        return self.score(incoming_records(mail, self.compat)).drop("token_count")

    def classify_strictly(self, mail: DataFrame) -> DataFrame:
        """Like ``classify``, but only messages whose ``status`` is ``ok`` get a verdict.

        Other statuses are ``no_subject`` and ``unknown_term``; the latter sets ``first_unknown``.
        """
        first_unknown = F.expr(
            "min_by(term, position) FILTER (WHERE known IS NULL) first_unknown"
        )
        scored = self.score(
            incoming_records(mail, self.compat), extra=[unknown_tokens(), first_unknown]
        )
        status = (
            F.when(F.isnull("token_count"), "no_subject")
            .when(F.col("unknown_tokens") > 0, "unknown_term")
            .otherwise("ok")
        )
        return scored.withColumns(
            {
                "status": status,
                "token_count": F.zeroifnull("token_count"),
                "verdict": F.when(status == "ok", F.col("verdict")),
            }
        )

    def description(self) -> dict[str, Any]:
        """Return the model metadata that is saved alongside the terms table."""
        return {
            "kind": KIND,
            "stats": asdict(self.stats),
            "size": asdict(self.size),
            "compat": self.compat,
            "smoothing": self.smoothing,
        }

    def save(self, path: str, buckets: int = 0, **metadata: Any) -> None:
        """Save a copy of this model and any extra ``metadata``, overwriting the one at ``path``."""
        draft = _draft_of_terms(self.terms, path, buckets)
        draft.with_info(**metadata, **self.description()).publish()

    def export_text(self, path: str) -> None:
        """Write the model to a single file in the text exchange format."""
        if self.smoothing != 1:
            raise ModelError(
                "the text format can only hold a model with a smoothing of 1"
            )
        write_model_text(asdict(self.stats), self.terms, path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, compat_text: bool = False
    ) -> WordModel:
        """Load a model from a directory or from a file in the text exchange format.

        A model directory stores the compat flag in its metadata. A text file does not, so
        ``compat_text`` supplies it.
        """
        if Location(spark, path).is_file():
            header, terms = read_model_text(spark, path)
            lookup = Lookup.measured(stage(terms, TERMS_TABLE), "term")
            return cls(lookup.table, WordStats(**header), lookup.size, compat_text)
        with open_model(spark, path, KIND) as snapshot:
            return cls.of_snapshot(snapshot).checked()

    @classmethod
    def of_snapshot(cls, snapshot: Snapshot) -> WordModel:
        """Load the model from a snapshot of a model directory."""
        info = snapshot.info
        stats = WordStats(**info["stats"])
        size = TableSize(**info["size"])
        return cls(
            snapshot.table(TERMS_TABLE), stats, size, info["compat"], info["smoothing"]
        )


def _draft_of_terms(terms: DataFrame, path: str, buckets: int) -> Snapshot:
    if buckets < 0:
        raise InputError("the number of term buckets cannot be negative")
    bucket_spec = BucketSpec("term", buckets) if buckets else None
    return Snapshot.blank(terms.sparkSession, path).put(
        TERMS_TABLE, terms, buckets=bucket_spec
    )
