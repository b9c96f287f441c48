"""Tests for the pipeline from documents to token files. The injected documents are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from mailsift.llm import recipe
from mailsift.sources.scratch import stage
from tests.llm.support import documents, make_edge_case_texts
from tests.llm.test_quality import reference_statistics
from tests.support.compare import assert_same_rows


def collect_stage_results(spark, docs, data_dir: str) -> list[list]:
    results = []
    for name, function in corpus_pipeline.STAGES:
        docs = stage(function(spark, docs, data_dir), name)
        if function is not corpus_pipeline.write_token_files:
            assert tuple(docs.columns) == recipe.DOCUMENT_COLUMNS
        results.append(docs.collect())
    return results


def test_each_stage_removes_expected_documents(spark, sample_dir):
    rows = recipe.read_corpus_table(spark, sample_dir, "documents").collect()
    benchmark_text = (
        recipe.read_corpus_table(spark, sample_dir, "benchmark").first().text
    )
    labels = recipe.read_corpus_table(spark, sample_dir, "labels").collect()
    high_quality_ids = {label.doc_id for label in labels if label.quality == 1}
    word_pool = " ".join(
        row.text for row in rows if row.doc_id in high_quality_ids and row.lang == "en"
    ).split()
    clean_text, other_text = (
        " ".join(random.Random(seed).sample(word_pool, 400)) for seed in (1, 2)
    )
    low_quality_text = "$$$ ".join(other_text.split())
    injected = {
        -1: low_quality_text,
        -2: clean_text + " too.",
        -3: f"{other_text} {benchmark_text}",
        -4: clean_text,
    }
    docs = documents(
        spark, [*rows, *((n, text, "en", "src0") for n, text in injected.items())]
    )

    *filtered, mixed, tokens = collect_stage_results(spark, docs, sample_dir)
    remaining_ids = [
        {row.doc_id for row in stage_rows if row.doc_id < 0} for stage_rows in filtered
    ]
    assert remaining_ids == [{-2, -3, -4}, {-3, -4}, {-4}]
    assert len(filtered[-1]) > 0.65 * len(rows)
    counts_by_id = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(filtered[-1]) and set(counts_by_id.values()) == {1, 2}
    selection = recipe.plan_mixture(documents(spark, filtered[-1])).selection()
    order = [(row.doc_id, row.epoch, row.draw) for row in tokens]
    assert_same_rows(selection.select("doc_id", "epoch", "draw"), order)


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES[:-1])
def test_stage_retains_expected_edge_case_rows(spark, sample_dir, name, function):
    sample_rows = recipe.read_corpus_table(spark, sample_dir, "documents").take(3)
    contaminated_row = (
        None,
        recipe.read_corpus_table(spark, sample_dir, "benchmark").first().text,
    )
    rows = [*make_edge_case_texts(), *sample_rows, contaminated_row]
    docs = documents(spark, rows)
    if function is corpus_pipeline.keep_good_quality:
        features = np.array([reference_statistics(row[1] or "") for row in rows])
        scores = recipe.fit_quality_model(spark, sample_dir).probabilities(features)
        expected = [row for row, score in zip(rows, scores) if score >= 0.7]
    elif function is corpus_pipeline.drop_near_duplicates:
        expected = set(rows) - {(901, ""), (None, None)}
    elif function is corpus_pipeline.drop_contaminated:
        expected = rows[:-1]
    else:
        # The edge-case rows form a single mixture leaf, so its budget is exactly one epoch.
        docs = documents(spark, make_edge_case_texts())
        expected = make_edge_case_texts()
    actual = function(spark, docs, sample_dir)
    assert tuple(actual.columns) == recipe.DOCUMENT_COLUMNS and 0 < len(expected) < len(
        rows
    )
    assert_same_rows(
        stage(actual, name), documents(spark, expected).select(*actual.columns)
    )


def test_final_stage_writes_all_edge_case_rows(spark, sample_dir):
    docs = documents(spark, make_edge_case_texts())
    stored = corpus_pipeline.write_token_files(spark, docs, sample_dir)
    assert_same_rows(stored.select("doc_id"), docs.select("doc_id"))


def test_handles_empty_input(spark, sample_dir):
    assert not any(collect_stage_results(spark, documents(spark, []), sample_dir))
