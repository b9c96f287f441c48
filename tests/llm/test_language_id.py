"""Tests for language identification using hyperdimensional profiles."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from mailsift.errors import TrainingDataError
from mailsift.llm import LanguageProfiles, ProfileSpace, queries
from mailsift.llm.recipe import read_corpus_table
from tests.llm.support import (
    documents,
    make_edge_case_texts,
    get_executed_plan,
    generate_words,
)

# Two synthetic languages with the same letters in opposite orders, and one in another script.
SYLLABLES = {
    "fwd": ["abc", "def", "ghi"],
    "rev": ["cba", "fed", "ihg"],
    "cyr": ["да", "нет"],
}


def samples(first_id: int, num_words: int) -> list[tuple]:
    return [
        (
            first_id + n,
            " ".join(generate_words(first_id + n, num_words, SYLLABLES[language])),
            language,
        )
        for n, language in enumerate(list(SYLLABLES) * 4)
    ]


def reference_profile(text: str) -> np.ndarray:
    def mix64(value: int) -> int:
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value % 2**64 ^ value % 2**64 >> shift) * factor
        return value

    def encode_letter(letter: str) -> np.ndarray:
        step = mix64(0x9E3779B97F4A7C15) | 1
        base = mix64(ord(letter) + 1)
        data = b"".join(
            mix64(base + n * step).to_bytes(8, "little") for n in range(1, 33)
        )
        return np.array(
            [-1 if bit == "1" else 1 for byte in data for bit in f"{byte:08b}"]
        )

    words = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())]
    trigrams = Counter(word[i : i + 3] for word in words for i in range(len(word) - 2))
    return sum(
        round(math.sqrt(count))
        * np.roll(encode_letter(a), 2)
        * np.roll(encode_letter(b), 1)
        * encode_letter(c)
        for (a, b, c), count in trigrams.items()
    )


@pytest.fixture(scope="module")
def model(spark) -> LanguageProfiles:
    invalid_rows = [(50, "abc abc", None), (51, None, "void"), (52, "123", "void")]
    return LanguageProfiles.fit(documents(spark, samples(0, 50) + invalid_rows))


def test_held_out_accuracy(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir)
    assert predictions.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = predictions.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert 0.2 < len(held_out_correct) / len(rows) < 0.3
    assert np.mean(held_out_correct) >= 0.98


def test_profile_is_weighted_sum_of_trigram_vectors():
    text = "Abba, abba abba; a CAB!"
    (actual,) = ProfileSpace().profiles(pa.array([text]), np.arange(1))
    assert actual.tolist() == reference_profile(text).tolist()


def test_predictions_maximize_cosine_similarity_to_reference_prototypes(spark, model):
    prototypes = {
        language: sum(
            reference_profile(text)
            for _, text, label in samples(0, 50)
            if label == language
        )
        for language in SYLLABLES
    }
    rows = [*samples(100, 3), (1, "abc cba CBA да", None), (2, "xyz", None)]
    expected = []
    for doc_id, text, _ in rows:
        profile = reference_profile(text) / np.linalg.norm(reference_profile(text))
        similarities = [
            (profile @ prototype / np.linalg.norm(prototype), label)
            for label, prototype in prototypes.items()
        ]
        score, language = max(similarities)
        expected.append((doc_id, language, pytest.approx(max(score, 0))))
    assert model.predict(documents(spark, rows)).collect() == expected


def test_distinguishes_languages_by_letter_order(spark, model):
    assert model.languages == ["cyr", "fwd", "rev"]
    rows = samples(100, 4)
    actual = {
        row.doc_id: row.lang_pred
        for row in model.predict(documents(spark, rows)).collect()
    }
    assert actual == {doc_id: language for doc_id, _, language in rows}


def test_long_text_is_not_truncated(spark, model):
    text = "1 " * 300_000 + "abcdef ghi"
    assert model.predict(documents(spark, [(1, text)])).first().lang_pred == "fwd"


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_texts(), (1, "́́")]
    predictions = model.predict(documents(spark, rows))
    assert "Exchange" not in get_executed_plan(predictions)
    actual = predictions.collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(actual, rows):
        has_no_letters = not any(map(str.isalpha, text or ""))
        assert (row.lang_pred == "und") == has_no_letters
        assert 0 <= row.score <= (0 if has_no_letters else 1)


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert {
        tuple(row[1:]) for row in LanguageProfiles.fit(docs).predict(docs).collect()
    } == {("aa", 1.0)}


def test_model_is_independent_of_partitioning(spark, model):
    refitted = LanguageProfiles.fit(documents(spark, samples(0, 50)).repartition(1))
    assert np.array_equal(refitted.prototypes, model.prototypes)


def test_empty_tables(spark, model):
    empty_df = documents(spark, [])
    assert model.predict(empty_df).count() == 0
    untrained = LanguageProfiles.fit(empty_df)
    assert tuple(untrained.predict(documents(spark, [(1, "abc")])).first()) == (
        1,
        "und",
        0.0,
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(TrainingDataError, match="more than 2"):
        LanguageProfiles.fit(documents(spark, samples(0, 5)), max_languages=2)
