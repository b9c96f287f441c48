"""One word model per customer domain, with a global fallback for domains with too little data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.errors import TrainingDataError
from mailsift.models.storage import open_model
from mailsift.models.word import MESSAGE_KEY, TERMS_TABLE
from mailsift.models.word_sets import STATS_TABLE, WordModelSet, with_priors
from mailsift.operators.counting import (
    class_total_aggregates,
    count_terms,
    vocab_size_aggregates,
)
from mailsift.sources.snapshots import Snapshot

KIND = "per-domain word"
GLOBAL_MODEL = "global"
MIN_RECORDS_PER_CLASS = 20


@dataclass(frozen=True)
class DomainModels:
    """The saved per-domain and global models, keyed by ``model_name``."""

    models: WordModelSet

    @classmethod
    def fit(
        cls, records: DataFrame, path: str, min_records: int = MIN_RECORDS_PER_CLASS
    ) -> DomainModels:
        """Fit and save a model per ``mail_domain`` and a global model over all records.

        Term counts are saved for every domain, but only a domain with terms and ``min_records``
        records in both classes gets statistics, and therefore its own model.
        """
        model_names = F.explode(
            F.array_compact(F.array(F.lit(GLOBAL_MODEL), _domain_model_name()))
        )
        keyed_records = records.withColumn("model_name", model_names)
        counts = count_terms(keyed_records, "model_name", count_records=True)
        draft = Snapshot.blank(records.sparkSession, path).put(TERMS_TABLE, counts)

        by_model = draft.table(TERMS_TABLE).groupBy("model_name")
        stats = with_priors(
            by_model.agg(*class_total_aggregates(), *vocab_size_aggregates())
        )
        is_global = F.col("model_name") == GLOBAL_MODEL
        has_min_records = F.least("spam_records", "ham_records") >= min_records
        can_score = F.isnotnull("p_spam")
        draft = draft.put(
            STATS_TABLE, stats.filter(can_score & (is_global | has_min_records))
        )

        models = WordModelSet.of_snapshot(draft, "model_name")
        if not models.stats.size.rows:
            raise TrainingDataError("the global word model needs terms in both classes")
        draft.with_info(kind=KIND, min_records=min_records).publish()
        return cls(models)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DomainModels:
        """Load the models that ``fit`` saved."""
        with open_model(spark, path, KIND) as snapshot:
            return cls(WordModelSet.of_snapshot(snapshot, "model_name"))

    def score(self, messages: DataFrame) -> DataFrame:
        """Score messages by their ``mail_domain``; ``model_used`` is domain or global."""
        model_lookup = self.models.stats.select(F.lit(True).alias("has_own"))
        assigned_messages = model_lookup.attach(
            messages.withColumn("model_name", _domain_model_name())
        ).withColumn("model_name", F.expr(f"IF(has_own, model_name, '{GLOBAL_MODEL}')"))
        scored = self.models.score(assigned_messages, [*MESSAGE_KEY, "mail_domain"])
        return scored.withColumn(
            "model_used", F.expr("IF(has_own, 'domain', 'global')")
        )


def _domain_model_name() -> Column:
    # The prefix prevents a domain named "global" from colliding with the global model.
    return F.concat(F.lit("@"), "mail_domain")
