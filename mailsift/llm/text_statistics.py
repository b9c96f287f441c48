"""Language-agnostic text statistics used as quality features.

Counts are log-transformed, and ratios use a square root or smoothed log-odds, so the features are
roughly normally distributed, as a Gaussian model expects. Smoothing keeps very short texts from
becoming outliers by chance.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from mailsift.llm.arrays import (
    RollingHash,
    mix64,
    sizes_to_run_ids,
    concat_ranges,
    find_run_offsets,
    run_sums,
)
from mailsift.llm.texts import CodePointBatch, WordBatch

STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
)

_SENTENCE_PUNCTUATION = ".,;:?'\"()-’“”«»、。，"
_CAPITAL, _LETTER, _DIGIT, _SENTENCE_MARK, _SYMBOL, _SPACE = _KINDS = range(6)
_SHORT_WORD_BYTES = 3


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``STATISTICS``."""
    kind_counts = _count_character_kinds(texts)
    non_space_counts = kind_counts[:, :_SPACE].sum(axis=1)
    words = WordBatch.verbatim(texts)
    word_counts = words.counts
    hashes = words.hashes()
    text_ids = sizes_to_run_ids(words.counts)
    short_word_counts = run_sums(
        words.ends - words.starts <= _SHORT_WORD_BYTES, words.bounds
    )
    adjacent_repeats = word_counts - np.bincount(
        text_ids[find_run_offsets(hashes, text_ids)[:-1]], minlength=len(texts)
    )
    _, top_word_counts = _count_repeats(hashes, text_ids, len(texts))
    trigram_counts = np.maximum(word_counts - 2, 0)
    trigram_hashes = RollingHash(hashes).of(
        concat_ranges(words.bounds[:-1], trigram_counts), 3
    )
    repeated_trigrams, _ = _count_repeats(
        trigram_hashes, sizes_to_run_ids(trigram_counts), len(texts)
    )

    def sqrt_char_ratio(kind: int) -> np.ndarray:
        return np.sqrt(kind_counts[:, kind] / (non_space_counts + 40) + 0.01)

    def sqrt_word_ratio(counts: np.ndarray) -> np.ndarray:
        return np.sqrt(counts / (word_counts + 8) + 0.01)

    features = {
        "words": np.log1p(np.log1p(word_counts)),
        "word_length": np.log((non_space_counts + 40) / (word_counts + 8)),
        "short_words": np.log(
            (short_word_counts + 3) / (word_counts - short_word_counts + 6)
        ),
        "capitals": sqrt_char_ratio(_CAPITAL),
        "digits": sqrt_char_ratio(_DIGIT),
        "sentence_marks": sqrt_char_ratio(_SENTENCE_MARK),
        "symbols": sqrt_char_ratio(_SYMBOL),
        "commonest_word": sqrt_word_ratio(top_word_counts),
        "doubled_words": sqrt_word_ratio(adjacent_repeats),
        "repeated_triples": sqrt_word_ratio(repeated_trigrams),
    }
    return np.column_stack([features[name] for name in STATISTICS])


def _count_character_kinds(texts: pa.Array) -> np.ndarray:
    characters = CodePointBatch.of(texts)
    alphabet = characters.alphabet()
    kinds = characters.translate(
        alphabet, np.array([_classify_character(chr(c)) for c in alphabet], np.uint8)
    )
    flat_indices = (
        np.repeat(np.arange(len(texts)) * len(_KINDS), np.diff(characters.bounds))
        + kinds
    )
    return np.bincount(flat_indices, minlength=len(texts) * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _SENTENCE_PUNCTUATION:
        return _SENTENCE_MARK
    if character.isupper():
        return _CAPITAL
    category = unicodedata.category(character)[0]
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category, _SYMBOL)


def _count_repeats(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate values and the count of its most frequent value."""
    text_id_bits = max(num_texts.bit_length(), 1)
    keys = np.sort(
        text_ids.view(np.uint64) << (64 - text_id_bits) | mix64(hashes) >> text_id_bits
    )
    run_offsets = find_run_offsets(keys)
    run_text_ids = text_ids[run_offsets[:-1]]
    frequencies = np.diff(run_offsets)
    max_frequencies = np.zeros(num_texts, np.int64)
    np.maximum.at(max_frequencies, run_text_ids, frequencies)
    return np.bincount(run_text_ids, frequencies - 1, num_texts), max_frequencies
