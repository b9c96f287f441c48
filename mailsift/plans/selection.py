"""Feature selection and model selection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.evaluation.recipes import choose_recipe
from mailsift.functions.verdicts import margin, round_score, sigmoid, spam_if
from mailsift.insights.terms import CHI_SQUARE_THRESHOLD, chi_square
from mailsift.models.bayes import BayesModel
from mailsift.models.word import WordModel
from mailsift.operators.counting import TermCounts, count_terms, deduplicate_tokens
from mailsift.operators.records import build_training_records
from mailsift.sources.scratch import stage
from mailsift.sources.snapshots import publish_table

CANDIDATES_TABLE = "candidates"


def select_terms(
    labeled_df: DataFrame, model_path: str, threshold: float = CHI_SQUARE_THRESHOLD
) -> DataFrame:
    """Run a chi-square test on every term and save a word model of the ``selected`` terms.

    On a small corpus, a class may have no selected terms. The test results are still returned,
    but the saved model will fail to load.
    """
    records = stage(
        build_training_records(labeled_df.select("label", "raw")), "records"
    )
    doc_frequencies = stage(
        count_terms(deduplicate_tokens(records), count_records=True), "presence"
    )
    results = chi_square(TermCounts.measure(doc_frequencies), threshold)

    selected_counts = count_terms(records).join(
        results.filter("selected"), "term", "left_semi"
    )
    WordModel.from_counts(
        selected_counts,
        path=model_path,
        require_both_classes=False,
        pruned_by={"chi_square": threshold},
    )
    return results


def build_best_model(
    labeled_df: DataFrame, model_path: str, results_path: str
) -> BayesModel:
    """Compare recipes on a holdout set, publish the results, and refit the best on all data."""
    records = stage(
        build_training_records(labeled_df.select("msg_id", "label", "raw")), "records"
    )
    best_recipe, results = choose_recipe(records)
    publish_table(results, results_path, CANDIDATES_TABLE)
    return BayesModel.fit(records, best_recipe, model_path)


def spam_scores(model: BayesModel, mail: DataFrame) -> DataFrame:
    """Compute a ``spam_score`` from 0 to 1 per distinct message; scores above 0.5 are spam."""
    # Round so that identical subjects get identical scores regardless of summation order.
    score = sigmoid(round_score(margin()))
    scored_df = model.classify(mail).withColumn("spam_score", score)
    return scored_df.withColumn("verdict", spam_if(F.col("spam_score") > 0.5))
