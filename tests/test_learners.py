"""Tests for fitted and iterative models, using brute-force references and holdout metrics."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift import HashedModel, WordModel, read_published
from mailsift.errors import InputError, TrainingDataError
from mailsift.evaluation import tuning
from mailsift.evaluation.validation import cross_validate, leave_one_out
from mailsift.insights.terms import chi_square
from mailsift.insights.themes import MISCELLANEOUS, find_themes
from mailsift.models.bayes import (
    BERNOULLI_CONFIG,
    MULTINOMIAL_CONFIG,
    BayesModel,
    BayesConfig,
)
from mailsift.models.calibration import Calibration
from mailsift.models.domains import DomainModels
from mailsift.operators.counting import TermCounts
from mailsift.operators.feedback import join_user_labels
from mailsift.operators.metrics import CONFUSION_COLUMNS, compute_confusion_matrix
from mailsift.operators.records import (
    extract_first_cleaned_subjects,
    build_training_records,
    build_incoming_records,
)
from mailsift.plans import selection
from mailsift.queries import insights, quality, shared, variants
from mailsift.sources.tables import read_table, read_tables, create_small_df
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.mail import frame, make_labeled_rows, read_rows


def read_corpus(data_dir: str) -> list[tuple]:
    return [(row["label"], row["raw"]) for row in read_rows(data_dir, "labeled_mail")]


def read_inbox(data_dir: str) -> dict[int, str | None]:
    return {row["msg_id"]: row["raw"] for row in read_rows(data_dir, "inbox_mail")}


def read_reported_labels(data_dir: str) -> dict[int, str]:
    labels = plain.get_latest_labels(read_rows(data_dir, "mail_reports"))
    return {
        msg_id: label for msg_id, label in labels.items() if label in ("ham", "spam")
    }


def test_leave_one_out_matches_model_trained_without_message(spark, awkward_dir):
    mail = read_rows(awkward_dir, "labeled_mail")
    expected = []
    for row in mail:
        if row["label"] in ("ham", "spam") and plain.subjects(row["raw"]):
            reference_model = plain.WordModel(
                (m["label"], m["raw"]) for m in mail if m is not row
            )
            scores = reference_model.score(row["raw"])
            expected.append(
                (row["msg_id"], row["label"], *scores, scores[2] != row["label"])
            )
    assert_same_rows(
        leave_one_out(read_table(spark, awkward_dir, "labeled_mail")), expected
    )


def test_holding_out_the_only_spam_message_yields_no_scores(spark):
    mail = frame(
        spark,
        "labeled_mail",
        make_labeled_rows([("spam", "win"), ("ham", "a"), ("ham", "b")]),
    )
    unscored = leave_one_out(mail).filter("verdict IS NULL")
    assert_same_rows(unscored, [(1, "spam", None, None, None, None)])
    assert_same_rows(
        cross_validate(mail).select("fold", "vocab_size"), [(2, 2), (3, 2)]
    )


def test_bernoulli_scores_match_sum_over_full_vocabulary(spark, awkward_dir):
    records = {"spam": [], "ham": []}
    for label, raw in read_corpus(awkward_dir):
        records.get(label, []).extend(set(plain.tokens(s)) for s in plain.subjects(raw))
    doc_freq = {
        label: Counter(t for doc in docs for t in doc)
        for label, docs in records.items()
    }
    vocabulary = doc_freq["spam"].keys() | doc_freq["ham"].keys()

    def score(label: str, present_terms: set[str]) -> float:
        class_size = len(records[label])
        term_probs = (
            (t, (1 + doc_freq[label][t]) / (class_size + 2)) for t in vocabulary
        )
        prior = (class_size + 1) / (sum(map(len, records.values())) + 2)
        factors = [
            prior,
            *(p if term in present_terms else 1 - p for term, p in term_probs),
        ]
        return math.fsum(map(math.log, factors))

    expected = [
        (
            msg_id,
            *plain.with_verdict(
                *(score(c, set(plain.tokens(subjects[0]))) for c in records)
            ),
        )
        for msg_id, raw in read_inbox(awkward_dir).items()
        if (subjects := plain.subjects(raw))
    ]
    assert_same_rows(
        variants.presence_word_model(spark, awkward_dir).dropna(), expected
    )


def test_bayes_model_validates_training_data_and_config(spark, tmp_path):
    mail = frame(
        spark, "labeled_mail", make_labeled_rows([("spam", "win"), ("ham", "!!!")])
    )
    BayesModel.fit(build_training_records(mail), BERNOULLI_CONFIG, str(tmp_path))
    with pytest.raises(TrainingDataError, match="terms in both classes"):
        BayesModel.fit(build_training_records(mail), MULTINOMIAL_CONFIG, str(tmp_path))
    with pytest.raises(TrainingDataError, match="records in both classes"):
        BayesModel.fit(
            build_training_records(mail.filter("label = 'spam'")),
            BERNOULLI_CONFIG,
            str(tmp_path),
        )
    assert BayesModel.load(spark, str(tmp_path)).recipe == BERNOULLI_CONFIG
    with pytest.raises(InputError):
        BayesConfig("bernoulli", once=False)


def test_logistic_probabilities_match_newton_solver(spark, data_dir):
    def vectorize(subject: str) -> np.ndarray:
        return np.bincount([*map(plain.bucket, subject.split()), 100]).astype(float)

    subjects = plain.HashedModel(read_corpus(data_dir)).subjects
    x = np.array(
        [vectorize(subject) for texts in subjects.values() for subject in texts]
    )
    y = np.array([label == "spam" for label, texts in subjects.items() for _ in texts])
    ridge = np.diag([0.01] * 100 + [0])
    weights = np.zeros(101)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(y) + ridge @ weights
        weights -= (
            np.linalg.solve(x.T * (p * (1 - p)) @ x / len(y) + ridge, gradient) / 2
        )

    inbox = read_inbox(data_dir)
    for msg_id, probability, verdict in variants.logistic_hashed_model(
        spark, data_dir
    ).collect():
        subject = plain.first(plain.extract_cleaned_subjects(inbox.pop(msg_id)))
        if subject is None:
            assert (probability, verdict) == (None, None)
        else:
            assert (
                abs(probability - 1 / (1 + np.exp(-vectorize(subject) @ weights)))
                < 0.002
            )
            assert verdict == ("spam" if probability > 0.5 else "ham")
    assert not inbox


def test_calibration_matches_isotonic_regression(spark, data_dir):
    rows = quality.calibrate_margins(spark, data_dir).collect()
    labels = read_reported_labels(data_dir)
    points = [(r.margin, labels[r.msg_id]) for r in rows if r.msg_id in labels]
    margins = sorted({margin for margin, _ in points if margin is not None})
    counts = Counter(points)
    cum_spam, cum_ham = (
        np.cumsum([0, *(counts[m, c] for m in margins)]) for c in ("spam", "ham")
    )
    cum_total = cum_spam + cum_ham

    def compute_isotonic_value(index: int) -> float:
        """Apply the max-min formula to the spam rates of all intervals containing ``index``."""
        starts = np.s_[: index + 1, None]
        ends = np.s_[index + 1 :]
        return (
            (
                (cum_spam[ends] - cum_spam[starts])
                / (cum_total[ends] - cum_total[starts])
            )
            .min(axis=1)
            .max()
        )

    fit = [compute_isotonic_value(index) for index in range(len(margins))]
    model = plain.WordModel(read_corpus(data_dir))
    inbox = read_inbox(data_dir)
    for msg_id, margin, probability in rows:
        log_spam, log_ham, verdict = model.score(inbox.pop(msg_id))
        if verdict is None:
            assert (margin, probability) == (None, None)
        else:
            assert float(margin) == pytest.approx(log_spam - log_ham, abs=5.01e-7)
            assert probability == pytest.approx(
                fit[max(bisect_right(margins, margin) - 1, 0)]
            )
    assert not inbox


def test_calibration_is_saved_with_model_and_can_be_empty(spark, awkward_dir):
    path = shared.fit_and_save_word_model(spark, awkward_dir)
    calibration = Calibration([-1.5, 2.0], [0.25, 0.75])
    calibration.save(spark, path)
    assert (
        Calibration.load(spark, path) == calibration
        and WordModel.load(spark, path).stats.vocab_size
    )

    unlabeled = spark.range(1).selectExpr(
        "string(NULL) label", "CAST(id AS decimal(18,6)) margin"
    )
    empty_calibration = Calibration.fit(unlabeled.dropna())
    assert empty_calibration.apply(unlabeled).first().spam_probability is None


def test_tuned_classifier_is_deterministic_and_comparable_to_baseline(
    spark, sample_dir
):
    rows = variants.tuned_subject_classifier(spark, sample_dir).collect()
    assert_same_rows(variants.tuned_subject_classifier(spark, sample_dir), rows)

    model = plain.WordModel(read_corpus(sample_dir))
    inbox = read_inbox(sample_dir)
    score_by_subject = {}
    for row in rows:
        subject = plain.first(plain.subjects(inbox[row.msg_id]))
        assert score_by_subject.setdefault(subject, row.spam_score) == row.spam_score
    assert len(rows) == len(inbox) and score_by_subject.pop(None) is None
    assert all(0 <= score <= 1 for score in score_by_subject.values())

    labels = read_reported_labels(sample_dir)
    holdout = [(labels[r.msg_id], r) for r in rows if r.msg_id in labels and r.verdict]
    baseline = [(label, model.score(inbox[row.msg_id])) for label, row in holdout]
    baseline_auc = plain.auc(
        [(label, spam - ham) for label, (spam, ham, _) in baseline]
    )
    baseline_accuracy = np.mean([label == scores[2] for label, scores in baseline])
    assert (
        plain.auc([(label, row.spam_score) for label, row in holdout])
        >= baseline_auc - 0.03
    )
    assert (
        np.mean([label == row.verdict for label, row in holdout])
        >= baseline_accuracy - 0.05
    )


def test_model_selection_records_all_candidates_and_saves_best(
    spark, awkward_dir, tmp_path
):
    model_path = str(tmp_path / "model")
    results_path = str(tmp_path / "results")
    selection.build_best_model(
        read_table(spark, awkward_dir, "labeled_mail"), model_path, results_path
    )
    rows = read_published(spark, results_path, selection.CANDIDATES_TABLE).collect()
    (best,) = (row for row in rows if row.best)
    assert len(rows) == 8 and best.auc + best.accuracy == max(
        r.auc + r.accuracy for r in rows
    )
    assert BayesModel.load(spark, model_path).recipe == BayesConfig(*best[:3])


def test_saved_grid_search_models_reproduce_reported_metrics(
    spark, sample_dir, tmp_path
):
    inbox, reports = read_tables(spark, sample_dir, "inbox_mail", "mail_reports")
    word_path = str(tmp_path / "word")
    hashed_path = str(tmp_path / "hashed")
    read_records = shared.corpus_records
    read_subjects = shared.corpus_subjects
    word_grid = tuning.tune_word_model(
        read_records(spark, sample_dir),
        shared.read_user_labeled_records(spark, sample_dir),
        word_path,
        [2, 5],
    )
    hashed_grid = tuning.tune_hashed_model(
        read_subjects(spark, sample_dir),
        join_user_labels(extract_first_cleaned_subjects(inbox), reports),
        hashed_path,
    )
    for grid, model in (
        (word_grid, WordModel.load(spark, word_path)),
        (hashed_grid, HashedModel.load(spark, hashed_path)),
    ):
        metrics = compute_confusion_matrix(
            join_user_labels(model.classify(inbox), reports)
        )
        assert_same_rows(
            grid.filter("best").select(*CONFUSION_COLUMNS, "accuracy"), metrics
        )


def test_selected_terms_are_saved_with_their_occurrence_counts(
    spark, sample_dir, tmp_path
):
    term_scores = selection.select_terms(
        read_table(spark, sample_dir, "labeled_mail"), str(tmp_path)
    )
    selected = {row.term for row in term_scores.filter("selected").collect()}
    expected = [
        row
        for row in plain.WordModel(read_corpus(sample_dir)).rows()
        if row[0] in selected
    ]
    model = WordModel.load(spark, str(tmp_path))
    assert_same_rows(model.terms, expected)
    assert model.stats.vocab_size == len(selected)


def test_chi_square_handles_large_counts_without_overflow(spark):
    big = 10**15
    rows = [
        (None, 3 * big, 3 * big),
        ("even", big, big),
        ("tilt", big + 1, big),
        ("junk", big, 0),
    ]
    counts = create_small_df(
        spark, rows, "term string, spam_count bigint, ham_count bigint"
    )
    assert_same_rows(
        chi_square(TermCounts.measure(counts)).select("term", "chi_square", "leaning"),
        [
            ("even", 0.0, "ham"),
            ("tilt", 0.75 / big, "spam"),
            ("junk", 1.2 * big, "spam"),
        ],
    )


def test_saved_domain_models_fall_back_to_global_model(spark, tmp_path):
    rows = [("a", "spam", "x"), ("a", "ham", "y"), *[("b", "ham", "x")] * 9]
    subjects = create_small_df(
        spark, rows, "mail_domain string, label string, subject string"
    )
    DomainModels.fit(build_incoming_records(subjects), str(tmp_path), min_records=1)
    test_df = create_small_df(
        spark, enumerate(["a", "b", None]), "msg_id int, mail_domain string"
    )
    scored = DomainModels.load(spark, str(tmp_path)).score(
        test_df.withColumn("tokens", F.lit(["x"]))
    )
    assert_same_rows(
        scored.select("mail_domain", "model_used", "verdict"),
        [("a", "domain", "spam"), ("b", "global", "ham"), (None, "global", "ham")],
    )


def collect_themes(spark, subjects: list[str], num_themes: int) -> list:
    messages = build_incoming_records(
        create_small_df(spark, ([s] for s in subjects), "subject string")
    )
    return sorted(find_themes(messages, num_themes, typical_terms=2).collect())


def test_synthetic_campaigns_are_clustered_into_themes(spark):
    campaigns = {"cheap pills": 30, "lottery winner": 20, "loan approved": 10}
    subjects = [
        f"{text} {text[2]}{n}" for text, size in campaigns.items() for n in range(size)
    ]
    themes = collect_themes(spark, [*subjects, "unique words", "!!!"], 3)
    assert [(row.theme, row.messages, sorted(row.typical_terms)) for row in themes] == [
        (MISCELLANEOUS, 2, ["unique", "words"]),
        (1, 30, ["cheap", "pills"]),
        (2, 20, ["lottery", "winner"]),
        (3, 10, ["approved", "loan"]),
    ]


def test_campaigns_are_not_unassigned_or_split_with_large_vocabulary(spark):
    campaigns = [" ".join(f"c{c}w{word}" for word in range(6)) for c in range(1000)]
    subjects = [
        f"{text} tag{c}x{n}" for c, text in enumerate(campaigns) for n in range(7)
    ]
    themes = collect_themes(spark, subjects, 20)
    assert MISCELLANEOUS not in [row.theme for row in themes] and len(themes) == 20
    assert all(row.messages % 7 == 0 and row.converged for row in themes)


def test_campaigns_with_many_rare_terms_each_map_to_one_theme(spark):
    rng, sizes = Random(0), range(1500, 700, -100)
    vocabularies = [[f"c{c}w{word}" for word in range(800)] for c in range(len(sizes))]
    subjects = [
        " ".join(rng.sample(vocabulary[:5], 3) + rng.sample(vocabulary, 6))
        for vocabulary, size in zip(vocabularies, sizes)
        for _ in range(size)
    ]
    for campaign, (row, size) in enumerate(
        zip(collect_themes(spark, subjects, 8), sizes, strict=True)
    ):
        assert row.messages == pytest.approx(size, rel=0.02)
        assert set(row.typical_terms) < set(vocabularies[campaign])


def test_theme_reports_most_frequent_subject_and_non_convergence(spark):
    subjects = [["Big win"], ["big win"], ["big win"], ["win big"]]
    messages = build_incoming_records(
        create_small_df(spark, subjects, "subject string")
    )
    (row,) = find_themes(messages, max_passes=1).collect()
    assert (row.example_subject, row.passes, row.converged) == ("big win", 1, False)


@pytest.mark.parametrize(
    "subjects", [[], ["alone"], ["same", "Same!"], ["a b", "a b", "a c"]]
)
def test_counts_all_messages_with_fewer_subjects_than_themes(spark, subjects):
    assert sum(row.messages for row in collect_themes(spark, subjects, 20)) == len(
        subjects
    )


def test_themes_cover_all_spam_and_are_deterministic(spark, sample_dir):
    model = plain.WordModel(read_corpus(sample_dir))
    spam_count = sum(
        model.score(raw)[2] == "spam" for raw in read_inbox(sample_dir).values()
    )
    rows = insights.spam_subject_themes(spark, sample_dir).collect()
    assert sum(row.messages for row in rows) == spam_count
    assert max(row.share for row in rows) < 0.5 and all(
        row.typical_terms for row in rows
    )
    assert_same_rows(insights.spam_subject_themes(spark, sample_dir), rows)
