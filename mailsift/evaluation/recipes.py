"""Select a naive Bayes configuration by holdout validation on labelled mail."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions.verdicts import round_score
from mailsift.models.bayes import BayesConfig
from mailsift.models.word import RECORD_KEY
from mailsift.operators.counting import TermCounts, count_terms
from mailsift.operators.metrics import area_under_roc, compute_confusion_matrix
from mailsift.operators.sampling import TEST, TRAIN, filter_split, random_split
from mailsift.operators.scoring import score_candidates
from mailsift.sources.scratch import stage
from mailsift.sources.tables import create_small_df

RECIPES = tuple(
    BayesConfig(formula, once, smoothing)
    for formula, once in (
        ("word", False),
        ("multinomial", False),
        ("multinomial", True),
        ("bernoulli", True),
    )
    for smoothing in (1.0, 0.5)
)

_RESULT_SCHEMA = "formula string, once boolean, smoothing double, auc double, accuracy double, best boolean"


def choose_recipe(
    records: DataFrame,
    configs: Sequence[BayesConfig] = RECIPES,
    train_share: float = 0.7,
) -> tuple[BayesConfig, DataFrame]:
    """Return the best config on the holdout set, along with one row of metrics per config.

    Records are split by subject text so that duplicate subjects cannot leak between the train
    and test sets. Configs are compared on ``auc`` plus ``accuracy``, which weights ranking and
    classification quality equally. Ties go to the config listed first.
    """
    keyed_records = records.withColumn("wording", F.array_join("tokens", " "))
    split_records = random_split(keyed_records, ["wording"], train_share).drop(
        "wording"
    )
    count_modes = sorted({config.once for config in configs})
    margins = (_score_holdout(split_records, configs, once) for once in count_modes)
    scored = stage(reduce(DataFrame.unionByName, margins), "margins")

    metrics = compute_confusion_matrix(scored, "recipe").join(
        area_under_roc(scored, ["recipe"]), "recipe"
    )
    results = dict.fromkeys(configs, (None, None))
    results.update(
        {configs[row.recipe]: (row.auc, row.accuracy) for row in metrics.collect()}
    )
    best_config = max(
        configs, key=lambda config: sum(metric or 0 for metric in results[config])
    )
    rows = (
        (*astuple(config), *results[config], config == best_config)
        for config in configs
    )
    return best_config, create_small_df(records.sparkSession, rows, _RESULT_SCHEMA)


def _score_holdout(
    split_records: DataFrame, configs: Sequence[BayesConfig], once: bool
) -> DataFrame:
    """Score the test set with every config whose token counting mode matches ``once``."""
    indices = [index for index, config in enumerate(configs) if config.once == once]
    prepared = configs[indices[0]].prepare(split_records)
    train, test = (
        filter_split(prepared, split).drop("side") for split in (TRAIN, TEST)
    )
    counts = TermCounts.measure(stage(count_terms(train, count_records=True), "terms"))
    rules = [configs[index].margin_rule(counts) for index in indices]
    return score_candidates(test, RECORD_KEY, counts.lookup, rules).select(
        F.get(F.lit(indices), "candidate").alias("recipe"),
        "label",
        "verdict",
        round_score(F.col("margin")).alias("margin"),
    )
