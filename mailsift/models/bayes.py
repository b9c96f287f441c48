"""Naive Bayes on exact words with a choice of formula, as an alternative to the word model."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from mailsift.errors import InputError, TrainingDataError
from mailsift.labels import CLASSES, HAM, SPAM
from mailsift.models.storage import open_model
from mailsift.models.word import MESSAGE_KEY, TERMS_TABLE, WordStats
from mailsift.operators.counting import TermCounts, count_terms, deduplicate_tokens
from mailsift.operators.records import incoming_records
from mailsift.operators.scoring import (
    LinearRule,
    add_linear_scores,
    build_class_rules,
    sql_double,
    with_verdict,
)
from mailsift.sources.snapshots import Snapshot

KIND = "naive Bayes"


def _word_rules(counts: TermCounts, alpha: float) -> dict[str, LinearRule]:
    """Build scoring rules with the word model's formula."""
    stats = WordStats.of_counts(counts)
    return build_class_rules(lambda label: stats.rule(label, alpha))


def _multinomial_rules(counts: TermCounts, alpha: float) -> dict[str, LinearRule]:
    """Build rules with record-count priors and likelihoods that sum to 1; skip unknown tokens."""

    def build_rule(label: str) -> LinearRule:
        prior = counts.records[label] / sum(counts.records.values())
        denominator = sql_double(counts.tokens[label] + alpha * counts.size.rows)
        weight = f"ln(({label}_count + {sql_double(alpha)}) / {denominator})"
        return LinearRule(sql_double(math.log(prior)), "0", weight)

    return build_class_rules(build_rule)


def _bernoulli_rules(counts: TermCounts, alpha: float) -> dict[str, LinearRule]:
    """Build rules that score the presence or absence of every vocabulary term.

    The bias holds the score of a subject in which all terms are absent, and a term's weight
    corrects that for its presence. So scoring only needs the words that occur in the subject.
    """
    term_prob = {
        label: f"({label}_count + {sql_double(alpha)}) / {sql_double(record_count + 2 * alpha)}"
        for label, record_count in counts.records.items()
    }
    all_absent_log_prob = counts.terms.selectExpr(
        *(f"ifnull(sum(log1p(-{term_prob[label]})), 0) AS {label}" for label in CLASSES)
    ).first()

    def build_rule(label: str) -> LinearRule:
        prior = (counts.records[label] + alpha) / (
            sum(counts.records.values()) + 2 * alpha
        )
        weight = f"ln({term_prob[label]}) - log1p(-{term_prob[label]})"
        return LinearRule(
            sql_double(math.log(prior) + all_absent_log_prob[label]), "0", weight
        )

    return build_class_rules(build_rule)


_FORMULAS = {
    "word": _word_rules,
    "multinomial": _multinomial_rules,
    "bernoulli": _bernoulli_rules,
}


@dataclass(frozen=True)
class BayesConfig:
    """Naive Bayes settings: formula, smoothing, and whether to deduplicate tokens per subject."""

    formula: str
    once: bool = False
    smoothing: float = 1.0

    def __post_init__(self) -> None:
        if self.formula not in _FORMULAS:
            raise InputError(f"the formula must be one of {', '.join(_FORMULAS)}")
        if self.formula == "bernoulli" and not self.once:
            raise InputError("the bernoulli formula counts a word once per subject")
        if self.smoothing <= 0:
            raise InputError("the smoothing must be above 0")

    def prepare(self, records: DataFrame) -> DataFrame:
        """Deduplicate each record's tokens if ``once`` is set."""
        return deduplicate_tokens(records) if self.once else records

    def check(self, counts: TermCounts) -> None:
        """Validate that both classes have terms, or records for the Bernoulli formula."""
        needs_terms = self.formula != "bernoulli"
        class_counts = counts.distinct_terms if needs_terms else counts.records
        if not all(class_counts.values()):
            raise TrainingDataError(
                f"a {self.formula} model needs {'terms' if needs_terms else 'records'} in both "
                f"classes, but there are {class_counts[SPAM]} in spam and {class_counts[HAM]} in ham"
            )

    def rules(self, counts: TermCounts) -> dict[str, LinearRule]:
        """Build the scoring rules for ``log_spam`` and ``log_ham``."""
        self.check(counts)
        return _FORMULAS[self.formula](counts, self.smoothing)

    def margin_rule(self, counts: TermCounts) -> LinearRule:
        """Build the rule for the spam score minus the ham score."""
        rules = self.rules(counts)
        return rules["log_spam"] - rules["log_ham"]


MULTINOMIAL_CONFIG = BayesConfig("multinomial")
BERNOULLI_CONFIG = BayesConfig("bernoulli", once=True)


@dataclass(frozen=True)
class BayesModel:
    """A naive Bayes model made of saved term counts and a scoring configuration."""

    counts: TermCounts
    recipe: BayesConfig

    @classmethod
    def fit(cls, records: DataFrame, config: BayesConfig, path: str) -> BayesModel:
        """Fit on labelled records and save the model, replacing any existing one at ``path``."""
        counts = count_terms(config.prepare(records), count_records=True)
        draft = Snapshot.blank(records.sparkSession, path).put(TERMS_TABLE, counts)
        model = cls(TermCounts.measure(draft.table(TERMS_TABLE)), config)
        config.check(model.counts)
        draft.with_info(kind=KIND, recipe=asdict(config)).publish()
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BayesModel:
        """Load a saved model."""
        with open_model(spark, path, KIND) as snapshot:
            counts = TermCounts.measure(snapshot.table(TERMS_TABLE))
            return cls(counts, BayesConfig(**snapshot.info["recipe"]))

    def classify(self, mail: DataFrame) -> DataFrame:
        """Classify each distinct message, replacing ``raw`` with subject, scores and verdict."""
        records = self.recipe.prepare(incoming_records(mail))
        rules = self.recipe.rules(self.counts)
        scores = add_linear_scores(records, MESSAGE_KEY, self.counts.lookup, rules)
        return with_verdict(scores).drop("token_count")
