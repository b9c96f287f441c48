"""Represent a batch of texts as flat arrays of code points or words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsift.llm.arrays import (
    build_binary_column,
    sizes_to_offsets,
    flatten_binary_column,
    mix64,
    sizes_to_run_ids,
    concat_ranges,
    run_sums,
    salt_from_seed,
    whole,
)

# Tab, line feed, vertical tab, form feed, carriage return and space.
WHITESPACE = b"\t\n\v\f\r "
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NOT_WHITESPACE = bytes(code not in WHITESPACE for code in range(256))
_ALPHANUMERIC_OR_NON_ASCII = bytes(
    code > 127 or chr(code).isalnum() for code in range(256)
)
_IS_LETTER_OR_NON_ASCII = bytes(
    code > 127 or chr(code).isalpha() for code in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
# Scripts written without spaces, and the lowest UTF-8 lead byte of their characters.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_MIN_UNSPACED_LEAD_BYTE = 0xE0


def document_id() -> Column:
    """Return the ``doc_id`` column cast to ``bigint``."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column, replacing nulls with "" and malformed UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def text_digest() -> Column:
    """Return a 128-bit digest of ``document_text``, used as a join key in place of the text."""
    return F.substring(F.sha2(document_text(), 256), 1, 32).alias("digest")


def padded(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a constant prefix and suffix to each text."""
    return pc.binary_join_element_wise(
        prefix, whole(texts).cast(pa.string()), suffix, ""
    )


@dataclass(frozen=True)
class CodePointBatch:
    """The concatenated code points of a batch of texts, with each text's offsets in ``bounds``."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> CodePointBatch:
        """Decode a string column into code points. The column must not contain nulls."""
        data, _ = flatten_binary_column(texts)
        code_points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")
        return cls(code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy()))

    def alphabet(self) -> np.ndarray:
        """Return the distinct code points in ascending order."""
        return np.flatnonzero(np.bincount(self.codes))

    def translate(self, alphabet: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Map each code point to its entry in ``values``, or to 0 if it is not in ``alphabet``."""
        lookup_table = np.zeros(self.codes.max(initial=0) + 1, values.dtype)
        lookup_table[alphabet] = values
        return lookup_table.take(self.codes)


@dataclass(frozen=True)
class WordBatch:
    """Words stored as byte ranges of ``data``, with each text's word offsets in ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def verbatim(cls, texts: pa.Array) -> WordBatch:
        """Split on ASCII whitespace without normalizing the words."""
        return cls._split(texts, _NOT_WHITESPACE)

    @classmethod
    def folded(cls, texts: pa.Array) -> WordBatch:
        """Split into lowercase alphanumeric words, so formatting differences are ignored.

        In scripts written without spaces, such as Chinese, each character counts as a word.
        """
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
        if (
            flatten_binary_column(normalized)[0].max(initial=0)
            >= _MIN_UNSPACED_LEAD_BYTE
        ):
            normalized = pc.replace_substring_regex(
                normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 "
            )
        return cls._split(normalized, _ALPHANUMERIC_OR_NON_ASCII)

    @classmethod
    def terms(cls, texts: pa.Array) -> WordBatch:
        """Split into runs of ASCII letters and non-ASCII characters, lowercasing only A-Z."""
        return cls._split(pc.ascii_lower(texts), _IS_LETTER_OR_NON_ASCII)

    @classmethod
    def _split(cls, texts: pa.Array, word_byte_table: bytes) -> WordBatch:
        padded_bytes, text_offsets = flatten_binary_column(padded(texts, " ", ""))
        # Pad with trailing spaces so the last word can be read in full 64-bit chunks.
        data = padded_bytes.tobytes() + b" " * 8
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        bounds = np.searchsorted(starts, text_offsets)
        return cls(np.frombuffer(data, np.uint8), starts, ends, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as a flat string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_separators = build_binary_column(self.data, offsets)
        return words_and_separators.take(2 * np.arange(len(self.starts))).view(
            pa.string()
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            chunks = uint64_windows[starts] << excess_bits
            return mix64(
                chunks + remaining_bytes.view(np.uint64) * salt_from_seed(seed)
            )

        sizes = self.ends - self.starts
        hashes = hash_chunks(self.starts, sizes)
        long_word_indices = np.flatnonzero(sizes > 8)
        tail_chunk_counts = (sizes[long_word_indices] - 1) // 8
        word_indices = long_word_indices[sizes_to_run_ids(tail_chunk_counts)]
        offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + offsets, sizes[word_indices] - offsets
        )
        hashes[long_word_indices] += run_sums(
            tail_hashes, sizes_to_offsets(tail_chunk_counts)
        )
        return hashes

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by ``mask`` with single spaces."""
        counts = run_sums(mask, self.bounds)
        text_offsets = sizes_to_offsets(counts)
        needs_space = np.ones(text_offsets[-1], bool)
        needs_space[text_offsets[1:][counts > 0] - 1] = False
        sizes = self.ends[mask] - self.starts[mask] + needs_space
        mask_deltas = np.zeros(len(self.data) + 1, np.int8)
        mask_deltas[self.starts[mask]] = 1
        mask_deltas[self.starts[mask] + sizes] -= 1
        data = self.data[np.cumsum(mask_deltas[:-1], dtype=np.int8).view(bool)]
        word_offsets = sizes_to_offsets(sizes)
        data[word_offsets[1:][needs_space] - 1] = ord(" ")
        return build_binary_column(data, word_offsets[text_offsets]).view(pa.string())
