"""Turning texts into token ids inside tasks, with a tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mailsift.errors import InputError
from mailsift.llm.arrays import (
    sizes_to_offsets,
    flatten_list_column,
    build_list_column,
    text_chunk_slices,
)
from mailsift.llm.texts import padded
from mailsift.llm.worker_memory import release_memory

FOLDER_VARIABLE = "TOKENIZER_DIR"

_REMEMBERED_BYTES = 48 << 20
_PORTION_BYTES = 1 << 18
_LINE_WORDS = 32
_LINES_AT_ONCE = 32
# Follows each word of a line. Should a word have the same token, the words are encoded singly.
_WORD_END = "\x01"
_SPACING_PROBE = "It's  a\ttest,\r\nof 12 spaced-out words ."
_IDLE_SECONDS = 3

_eviction_timers: list[threading.Timer] = []


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer's JSON definition, and the id that ends every document.

    ``wordwise`` says that the tokenizer drops whitespace and never looks across it. Each distinct
    word is then encoded once and remembered, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    wordwise: bool = False

    @classmethod
    def load(
        cls, name: str, end_id: int, wordwise: bool = False, folder: str | None = None
    ) -> TokenizerSpec:
        """Read a file on the submitting machine, by default from the folder ``TOKENIZER_DIR``."""
        file = Path(folder or os.environ.get(FOLDER_VARIABLE, ""), name)
        if not file.is_file():
            raise InputError(
                f"there is no tokenizer file {file}; is {FOLDER_VARIABLE} set?"
            )
        if not 0 <= end_id < 2**32:
            raise InputError("the end id must be an unsigned 32-bit integer")
        spec = cls(file.read_text("utf-8"), end_id, wordwise)
        if wordwise:
            whole, *words = Encoder(spec).ids(
                pa.array([_SPACING_PROBE, *_SPACING_PROBE.split()])
            )
            if whole.as_py() != [token for word in words for token in word.as_py()]:
                raise InputError(f"the tokenizer {name} does not encode word by word")
        return spec


class Encoder:
    """A loaded tokenizer, with a memory of bounded size for the words that it has encoded."""

    def __init__(self, spec: TokenizerSpec):
        self._spec = spec
        self._tokenizer = Tokenizer.from_str(spec.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self._word_end, _ = flatten_list_column(self.ids(pa.array([_WORD_END])))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and how many each text has."""
        if self._spec.wordwise:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            ids, word_bounds = flatten_list_column(self._remembered(words.flatten()))
            bounds = word_bounds[sizes_to_offsets(words.value_lengths().to_numpy())]
        else:
            ids, bounds = flatten_list_column(self.ids(texts))
        return np.insert(ids, bounds[1:], self._spec.end_id), np.diff(bounds) + 1

    def ids(self, texts: pa.Array) -> pa.Array:
        """The list of ids of each text, straight from the tokenizer, with no special ones added."""
        lists = [self._word_ids[:0]]
        for rows in text_chunk_slices(texts, _PORTION_BYTES, max_rows=_LINES_AT_ONCE):
            portion = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                portion, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat = np.fromiter(chain.from_iterable(ids), np.uint32)
            lists.append(build_list_column(flat, sizes_to_offsets(list(map(len, ids)))))
        return pa.concat_arrays(lists)

    def _remembered(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            # The words that came first are the likeliest to come again.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        # The many known words probe a table of the few at hand, which is cheaper than the reverse.
        numbered = words.dictionary_encode()
        distinct = numbered.dictionary
        found = pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        slots = np.full(len(distinct), -1, np.int32)
        slots[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = distinct.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new))
        word_ids = pa.concat_arrays([self._word_ids, self._learned(new)])
        self._words, self._word_ids = pa.concat_arrays([self._words, new]), word_ids
        return word_ids.take(slots).take(numbered.indices)

    def _learned(self, words: pa.Array) -> pa.Array:
        """``ids`` for single words, which the tokenizer takes faster a line of them at a time."""
        lists = [self._word_ids[:0]]
        for start in range(0, len(words), _LINE_WORDS * _LINES_AT_ONCE):
            some = words[start : start + _LINE_WORDS * _LINES_AT_ONCE]
            line_bounds = np.append(np.arange(0, len(some), _LINE_WORDS), len(some))
            marked = build_list_column(padded(some, "", f" {_WORD_END} "), line_bounds)
            ids, _ = flatten_list_column(self.ids(pc.binary_join(marked, "")))
            ends = np.flatnonzero(np.isin(ids, self._word_end))
            if len(self._word_end) == 1 and len(ends) == len(some):
                bounds = np.append(0, ends - np.arange(len(ends)))
                lists.append(build_list_column(np.delete(ids, ends), bounds))
            else:
                lists.append(self.ids(some))
        return pa.concat_arrays(lists)


@contextmanager
def worker_encoder(spec: TokenizerSpec) -> Iterator[Encoder]:
    """The encoder that a Python worker's successive tasks share. It goes once they stop coming."""
    while _eviction_timers:
        _eviction_timers.pop().cancel()
    try:
        yield _get_shared_encoder(spec)
    finally:
        expiry = threading.Timer(_IDLE_SECONDS, _evict_encoder)
        expiry.daemon = True
        expiry.start()
        _eviction_timers.append(expiry)


@lru_cache(maxsize=1)
def _get_shared_encoder(spec: TokenizerSpec) -> Encoder:
    release_memory()
    # A task has a single core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(spec)


def _evict_encoder() -> None:
    _get_shared_encoder.cache_clear()
    release_memory()
