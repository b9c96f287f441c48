"""Tests for tokenization, distributed key counts and connected components."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailsift.llm import tally
from mailsift.llm.arrays import RollingHash, chunk_slices
from mailsift.llm.components import connected_components
from mailsift.llm.tally import TextBlocks, KeyCounts
from mailsift.llm.texts import WORD_PATTERN, WordBatch
from mailsift.sources.scratch import Workspace
from mailsift.sources.tables import create_small_df
from tests.llm.support import tokenize_lowercase

TEXTS = st.lists(
    st.text("ab \t\n\x0b\x00\x1c.É —🙂", max_size=40), min_size=1, max_size=6
)


@given(TEXTS, st.randoms())
@settings(deadline=None)
def test_word_split_and_join_match_python_strings(texts, rng):
    tokenized = [re.findall(WORD_PATTERN, text) for text in texts]
    masks = [[rng.random() < 0.6 for _ in words] for words in tokenized]
    joined = WordBatch.verbatim(pa.array(texts)).joined(np.array(sum(masks, []), bool))
    expected = [
        " ".join(w for w, selected in zip(*pair) if selected)
        for pair in zip(tokenized, masks)
    ]
    assert joined.to_pylist() == expected


@given(TEXTS)
@settings(deadline=None)
def test_normalized_words_ignore_case_and_punctuation(texts):
    words = WordBatch.folded(pa.array(texts))
    joined = words.joined(np.ones(len(words.starts), bool))
    assert joined.to_pylist() == [" ".join(tokenize_lowercase(text)) for text in texts]


def test_word_hashes_are_equal_iff_words_are_equal():
    words = [
        a * m + b * n
        for a in "a\0"
        for b in "b\0"
        for m in range(1, 20)
        for n in range(20)
    ]
    hashes = WordBatch.verbatim(pa.array([" ".join(words), "\n".join(words)])).hashes()
    assert len(set(zip(words * 2, hashes))) == len(set(words)) == len(set(hashes))


def test_rolling_hash_depends_on_content_not_position():
    hashes = RollingHash(np.array([1, 2, 3, 1, 2, 3, 2, 1], np.uint32)).of(
        np.arange(6), 3
    )
    assert hashes[0] == hashes[3] and len(set(hashes)) == 5


def test_chunk_slices_respect_limit_without_splitting_elements():
    slices = list(chunk_slices(np.array([3, 3, 20, 0, 5, 1]), 6))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 6)]


@pytest.mark.parametrize(
    "fan_out", [tally.FAN_OUT, 3], ids=["directly", "through_relays"]
)
def test_each_block_receives_global_counts_for_its_keys(spark, monkeypatch, fan_out):
    monkeypatch.setattr(tally, "FAN_OUT", fan_out)
    rng = random.Random(1)
    key_pool = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(900))]
    keys = [key_pool[7]] * 1000 + rng.choices(key_pool, k=2000)
    df = create_small_df(spark, enumerate(map(str, keys)), "id bigint, text string")

    def count_keys(block: pa.Table) -> KeyCounts:
        return KeyCounts(
            *np.unique(block["text"].cast(pa.uint64()), return_counts=True)
        )

    def build_totals_table(block: pa.Table, totals) -> pa.Table:
        return pa.table(
            {"key": count_keys(block).keys.astype(str), "total": totals.counts}
        )

    blocks = TextBlocks.of(df, block_bytes=5000)
    actual = blocks.apply(
        build_totals_table,
        blocks.tally(count_keys, 2**64, 3000),
        "key string, total bigint",
    )
    assert {(int(key), total) for key, total in actual.collect()} == set(
        Counter(keys).items()
    )


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, links_per_task):
    chain = [(node, node + 1) for node in range(150)]
    star = [(node, 1000) for node in range(1001, 1150)]
    pairs = [(-node, -node - 500) for node in range(1, 40)]
    edges = create_small_df(
        spark, chain + star + pairs + pairs + [(7000, 7000)], "a bigint, b bigint"
    )
    with Workspace(spark) as workspace:
        actual = connected_components(edges, workspace, links_per_task).collect()
    components = {
        component_id: {m for m, c in actual if c == component_id}
        for _, component_id in actual
    }
    expected = [set(range(151)), set(range(1000, 1150)), {7000}, *map(set, pairs)]
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, expected))
    assert all(component_id in members for component_id, members in components.items())
    assert len(actual) == sum(map(len, expected))
    assert not workspace.exists()
