"""Tests for the quality classifier. Low-quality examples are corrupted synthetic prose."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from mailsift.llm import QualityModel, queries, recipe
from mailsift.llm.text_statistics import STATISTICS, compute_text_statistics
from mailsift.sources.tables import create_small_df, table_path
from tests.llm.support import documents, make_edge_case_texts, generate_words
from tests.support.compare import assert_same_rows


def text_and_label(n: int) -> tuple[str, int]:
    words = generate_words(n, 40 + n % 90)
    corrupted_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return (
        (corrupted_texts[n % 3], 0)
        if n % 4 == 0
        else (" ".join(words).capitalize() + ".", 1)
    )


def reference_statistics(text: str) -> list[float]:
    words = text.encode().split()
    non_space_chars = [char for char in text if not char.isspace()]
    punctuation = sum(char in ".,;:?'\"()-’“”«»、。，" for char in non_space_chars)
    digits, letters = (
        len(regex.findall(pattern, text)) for pattern in (r"\p{N}", r"[\p{L}\p{M}]")
    )
    uppercase = sum(map(str.isupper, non_space_chars))
    symbols = len(non_space_chars) - letters - digits - punctuation
    short_word_count = sum(len(word) <= 3 for word in words)
    trigrams = list(zip(words, words[1:], words[2:]))
    max_word_frequency = max(Counter(words).values(), default=0)
    repetition_counts = (
        max_word_frequency,
        sum(a == b for a, b in pairwise(words)),
        len(trigrams) - len(set(trigrams)),
    )
    return [
        math.log(1 + math.log(1 + len(words))),
        math.log((len(non_space_chars) + 40) / (len(words) + 8)),
        math.log((short_word_count + 3) / (len(words) - short_word_count + 6)),
        *(
            math.sqrt(n / (len(non_space_chars) + 40) + 0.01)
            for n in (uppercase, digits, punctuation, symbols)
        ),
        *(math.sqrt(n / (len(words) + 8) + 0.01) for n in repetition_counts),
    ]


def tables(spark, doc_ids: range):
    labels = [(n, text_and_label(n)[1]) for n in doc_ids]
    docs_df = documents(spark, [(n, text_and_label(n)[0]) for n in doc_ids])
    return docs_df, create_small_df(spark, labels, recipe.SCHEMAS["labels"])


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    return QualityModel.fit(*tables(spark, range(120)), pooling=0.2, shrinkage=0.3)


def test_held_out_accuracy(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    assert scores_df.columns == ["doc_id", "held_out", "score", "predicted"]
    labels_df = recipe.read_corpus_table(spark, sample_dir, "labels")
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    assert np.mean([row.predicted for row in rows if row.quality == 1]) >= 0.97
    assert np.mean([row.predicted for row in rows if row.quality == 0]) <= 0.1


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels_df = recipe.read_corpus_table(spark, sample_dir, "labels")
    flipped_label = F.when(recipe.held_out(), 1 - labels_df.quality).otherwise(
        labels_df.quality
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    docs_df = recipe.read_corpus_table(spark, sample_dir, "documents")
    docs_df.write.parquet(table_path(str(tmp_path), "documents"))
    baseline_model, flipped_model = (
        recipe.fit_quality_model(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert np.allclose(
        baseline_model.classes[0].inverse_factor,
        flipped_model.classes[0].inverse_factor,
    )


def test_scores_match_reference_gaussian_classifier(spark, model):
    texts, labels = map(np.array, zip(*map(text_and_label, range(120))))
    features = np.array([reference_statistics(text) for text in texts])
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled_cov = 0.25 * class_covs[0] + 0.75 * class_covs[1]
    log_densities = []
    for label, prior in enumerate([0.25, 0.75]):
        covariance = 0.7 * (0.8 * class_covs[label] + 0.2 * pooled_cov) + np.diag(
            0.3 * np.diag(pooled_cov) + 1e-4
        )
        centered = features - features[labels == label].mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        log_densities.append(
            np.log(prior) - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )
    log_odds = model.classes[1].log_density(features) - model.classes[0].log_density(
        features
    )
    assert np.allclose(log_odds, log_densities[1] - log_densities[0])
    scores = [row.score for row in model.score(tables(spark, range(120))[0]).collect()]
    assert np.allclose(
        scores, np.exp(log_densities[1] - np.logaddexp(*log_densities)), atol=0
    )


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_texts()] + [
        "one",
        "one two two two two",
    ]
    batch_stats = compute_text_statistics(pa.array(texts))
    assert (
        batch_stats.shape == (len(texts), len(STATISTICS))
        and np.isfinite(batch_stats).all()
    )
    assert np.allclose(batch_stats, [reference_statistics(text) for text in texts])
    assert np.array_equal(
        batch_stats, [compute_text_statistics(pa.array([text]))[0] for text in texts]
    )


def test_filter_keeps_high_quality_rows_and_preserves_columns(spark, model):
    docs_df, _ = tables(spark, range(200, 260))
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.filter("doc_id % 4 != 0"))


def test_handles_edge_case_rows_and_invalid_labels(spark):
    labels = [
        (900, 0),
        (901, 0),
        (902, 1),
        (902, 1),
        (908, 1),
        (905, None),
        (906, 7),
        (None, 0),
    ]
    docs_df = documents(spark, make_edge_case_texts())
    model = QualityModel.fit(
        docs_df, create_small_df(spark, labels, recipe.SCHEMAS["labels"])
    )
    scores = model.score(docs_df).collect()
    assert [row.doc_id for row in scores] == [
        doc_id for doc_id, _ in make_edge_case_texts()
    ]
    assert all(0 <= row.score <= 1 for row in scores)
    assert scores[0].score == scores[1].score < 0.5 < scores[2].score == scores[3].score


@pytest.mark.parametrize(
    "seen, score", [("false", 1), ("quality = 1", 1), ("quality = 0", 0)]
)
def test_handles_missing_class_and_empty_input(spark, seen, score):
    docs_df, labels_df = tables(spark, range(8))
    model = QualityModel.fit(docs_df, labels_df.filter(seen))
    assert {row.score for row in model.score(docs_df).collect()} == {score}
    assert model.score(documents(spark, [])).count() == 0
