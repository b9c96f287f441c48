"""Language identification using hyperdimensional profiles of letter trigrams.

Every letter has a random vector of +1 and -1. A trigram's vector is the product of its letters'
vectors, each rotated by its position (binding). A text's profile is the sum of its trigrams'
vectors (bundling), and a language's prototype is the sum of its texts' profiles. A text is assigned
the language whose prototype has the highest cosine similarity. See Joshi, Halseth and Kanerva,
"Language geometry using random indexing" (2016).

The model has a fixed size per language, regardless of script or corpus size.
Training shuffles only partial prototypes, and prediction requires no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.errors import InputError, TrainingDataError
from mailsift.llm.arrays import (
    mix64,
    sizes_to_run_ids,
    run_sums,
    salt_from_seed,
    text_chunk_slices,
)
from mailsift.llm.texts import CodePointBatch, document_id, document_text, padded
from mailsift.shipping import ship_package

UNDETERMINED = "und"

_CHUNK_BYTES = 1 << 19
_CHUNK_ROWS = 256
_TRIGRAMS_PER_BATCH = 512


@dataclass(frozen=True)
class ProfileSpace:
    """Random letter vectors, derived from a seed so that no lookup table is needed."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions <= 0 or self.dimensions % 64:
            raise InputError(
                "the number of dimensions must be a positive multiple of 64"
            )

    def profiles(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the text profiles within each group. Texts without letters contribute nothing.

        Trigrams are extracted from each lowercased word, including its two boundaries. Each is
        weighted by the square root of its frequency in the text, so keyword stuffing cannot
        dominate the profile.
        """
        alphabet, text_idx, trigrams, counts = _count_trigrams(texts)
        unique_trigrams, col_idx = np.unique(trigrams, return_inverse=True)
        shape = (group_ids.max() + 1, len(unique_trigrams))
        flat_idx = group_ids[text_idx] * len(unique_trigrams) + col_idx
        weights = np.zeros(shape, np.float32)
        np.add.at(
            weights.reshape(-1), flat_idx, np.rint(np.sqrt(counts)).astype(np.float32)
        )

        rotated = self._rotated_letters(alphabet)
        letter_idx = np.unravel_index(unique_trigrams, (len(alphabet),) * 3)
        negative_weights = np.zeros((shape[0], self.dimensions))
        for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_BATCH):
            batch = slice(start, start + _TRIGRAMS_PER_BATCH)
            first, second, third = (
                rotated[pos][letter_idx[pos][batch]] for pos in range(3)
            )
            trigram_bits = np.unpackbits(first ^ second ^ third, axis=1)
            negative_weights += weights[:, batch] @ trigram_bits.astype(np.float32)
        return (
            weights.sum(axis=1, dtype=np.float64, keepdims=True) - 2 * negative_weights
        )

    def _rotated_letters(self, alphabet: np.ndarray) -> list[np.ndarray]:
        """Return bit-packed letter vectors for each trigram position; a set bit represents -1."""
        lanes = np.arange(self.dimensions // 64, dtype=np.uint64) * salt_from_seed(
            self.seed
        )
        hashes = mix64(mix64(alphabet + 1)[:, None] + lanes + salt_from_seed(self.seed))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), axis=1)
        return [
            np.packbits(np.roll(bits, shift, axis=1), axis=1) for shift in (2, 1, 0)
        ]


@dataclass(frozen=True)
class LanguageProfiles:
    """Language classifier with one prototype vector per language, in alphabetical order."""

    space: ProfileSpace
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        space: ProfileSpace = ProfileSpace(),
        max_languages: int = 1000,
    ) -> LanguageProfiles:
        """Fit the prototypes on the ``text`` and ``lang`` columns, without deduplicating rows.

        Rows with a null ``lang`` or no letters are ignored. Exceeding ``max_languages`` raises
        ``TrainingDataError``, because the model is broadcast to every executor.
        """
        ship_package(docs.sparkSession)

        def compute_partial_prototypes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = defaultdict(lambda: np.zeros(space.dimensions, np.int64))
            for batch in batches:
                for chunk in text_chunk_slices(
                    batch["text"], _CHUNK_BYTES, _CHUNK_ROWS
                ):
                    languages = batch["lang"][chunk].dictionary_encode()
                    profiles = space.profiles(
                        batch["text"][chunk], languages.indices.to_numpy()
                    )
                    for language, profile in zip(
                        languages.dictionary.to_pylist(), profiles
                    ):
                        if profile.any():
                            sums[language] += profile.astype(np.int64)
            if sums:
                yield pa.record_batch(
                    {"lang": list(sums), "profile": list(sums.values())}
                )

        components = (
            docs.select(F.col("lang").cast("string"), document_text())
            .filter("lang IS NOT NULL")
            .mapInArrow(
                compute_partial_prototypes, "lang string, profile array<bigint>"
            )
            .select("lang", F.posexplode("profile").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .limit(max_languages * space.dimensions + 1)
            .toArrow()
            .sort_by([("lang", "ascending"), ("dimension", "ascending")])
        )
        if components.num_rows > max_languages * space.dimensions:
            raise TrainingDataError(
                f"the lang column has more than {max_languages} values"
            )
        prototypes = components["value"].to_numpy().reshape(-1, space.dimensions)
        return cls(
            space,
            components["lang"].unique().to_pylist(),
            _l2_normalize(prototypes.astype(float)),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

        The score is the cosine similarity to the nearest prototype, clipped at 0. Ties go to the
        language that sorts first. Texts that are null or have no letters get ``und`` with score 0,
        as do all texts if the model has no languages. ``doc_id`` is passed through, other columns
        are ignored, and empty input produces empty output.
        """
        ship_package(docs.sparkSession)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_chunk_slices(
                    batch["text"], _CHUNK_BYTES, _CHUNK_ROWS
                ):
                    languages, scores = broadcast_model.value.nearest(
                        batch["text"][chunk]
                    )
                    doc_ids = batch["doc_id"][chunk]
                    yield pa.record_batch(
                        {"doc_id": doc_ids, "lang_pred": languages, "score": scores}
                    )

        return docs.select(document_id(), document_text()).mapInArrow(
            predict_batches, "doc_id bigint, lang_pred string, score double"
        )

    def nearest(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and score for each text in a small batch."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        profiles = self.space.profiles(texts, np.arange(len(texts)))
        similarities = (_l2_normalize(profiles) @ self.prototypes.T).round(12)
        best_idx = np.where(
            profiles.any(axis=1), similarities.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return labels.take(best_idx), similarities.max(axis=1).clip(0, 1)


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Count trigrams per text, returning the alphabet, text indices, trigram codes and counts.

    The alphabet starts with a space, which represents every character other than letters and
    combining marks. A trigram's code uses its letters' alphabet indices as digits.
    """
    code_points = CodePointBatch.of(padded(pc.utf8_lower(texts), " ", " "))
    unique_codes = code_points.alphabet()
    categories = np.array([unicodedata.category(chr(code))[0] for code in unique_codes])
    alphabet = np.append(
        ord(" "), unique_codes[(categories == "L") | (categories == "M")]
    )
    base = len(alphabet)
    symbols = code_points.translate(alphabet, np.arange(base))
    text_idx = sizes_to_run_ids(np.diff(code_points.bounds))
    keys = (
        (text_idx[1:-1] * base + symbols[:-2]) * base + symbols[1:-1]
    ) * base + symbols[2:]
    keys, counts = np.unique(keys[symbols[1:-1] > 0], return_counts=True)
    text_idx, trigrams = np.divmod(keys, base**3)
    if "M" in categories:
        letter_counts = run_sums(
            code_points.translate(unique_codes, categories == "L"), code_points.bounds
        )
        counts *= letter_counts[text_idx] > 0
    return alphabet, text_idx, trigrams, counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
