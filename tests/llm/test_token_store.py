"""Tests for directly addressable codes and the token files encoded with them."""

from __future__ import annotations

import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailsift.errors import InputError, OutputExistsError
from mailsift.llm import (
    TokenizerSpec,
    TokenStore,
    open_token_file,
    queries,
    recipe,
    tokenizing,
)
from mailsift.llm.addressable_codes import (
    DirectlyAddressableCodes,
    optimal_chunk_widths,
    encode,
)
from tests.llm.support import documents, make_edge_case_texts, generate_words
from tests.support.compare import assert_same_rows

WIDTHS = st.sampled_from([None, [1, 7, 24], [32]])
TEXT_FRAGMENTS = [*"aé \t\n\x0b\x1c\x85 ́Σİ'1.🙂", "'s", "<|endoftext|>", "word"]


@pytest.fixture(scope="module")
def spec() -> TokenizerSpec:
    return TokenizerSpec.load(recipe.TOKENIZER_FILE, end_id=1, wordwise=True)


def reference_token_ids(
    spec: TokenizerSpec, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(spec.definition)
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    return [[*encoding.ids, spec.end_id] for encoding in encodings]


@given(st.integers(0, 1300), st.integers(0, 32), WIDTHS, st.data())
@settings(deadline=None)
def test_codes_round_trip_for_any_range(count, bits, widths, data):
    rng = np.random.default_rng(count)
    values = rng.integers(2**bits, size=count) >> rng.integers(bits + 1, size=count)
    words = encode(values.astype(np.uint32), widths)
    codes = DirectlyAddressableCodes(lambda start, stop: words[start:stop])
    start, stop = sorted(data.draw(st.integers(0, count)) for _ in range(2))
    assert codes.read(0, len(codes)).tolist() == values.tolist()
    assert codes.read(start, stop).tolist() == values[start:stop].tolist()


def test_random_access_reads_few_words_and_small_values_compress():
    values = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 49_000).astype(
        np.uint32
    )
    words, read_sizes = encode(values), []
    codes = DirectlyAddressableCodes(
        lambda start, stop: read_sizes.append(stop - start) or words[start:stop]
    )
    assert len(optimal_chunk_widths(values)) > 1 and 64 * len(words) / len(values) < 10
    for index in (0, 511, 512, int(values.argmax()), 199_999):
        read_sizes.clear()
        assert codes[index] == values[index]
        assert sum(read_sizes) <= 11 * len(optimal_chunk_widths(values))
    with pytest.raises(IndexError):
        codes[200_000]
    with pytest.raises(ValueError, match="cannot hold"):
        encode(values, [4, 4])


def test_word_caching_and_eviction_preserve_token_ids(spec, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    encoder = tokenizing.Encoder(spec)
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(TEXT_FRAGMENTS, rng.integers(30))) for _ in range(3000)]
    texts[1000] = f"a {tokenizing._WORD_END} b{tokenizing._WORD_END}"
    expected = reference_token_ids(spec, texts)
    for start in range(0, len(texts), 300):
        ids, sizes = encoder.encode(pa.array(texts[start : start + 300]))
        assert ids.tolist() == sum(expected[start : start + 300], [])
        assert sizes.tolist() == list(map(len, expected[start : start + 300]))


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    with pytest.raises(InputError, match="word by word"):
        TokenizerSpec.load("byte_bpe_50k.json", end_id=50_256, wordwise=True)
    spec = TokenizerSpec.load("byte_bpe_50k.json", end_id=50_256)
    texts = ["a  b\nc", ""]
    ids, _ = tokenizing.Encoder(spec).encode(pa.array(texts))
    assert ids.tolist() == sum(reference_token_ids(spec, texts), [])


def test_edge_case_rows_round_trip_across_multiple_files(spark, spec, tmp_path):
    rows = make_edge_case_texts() + [
        (n * 37 % 200, " ".join(generate_words(n, n % 50))) for n in range(200)
    ]
    store_dir = tmp_path / "tokens 100% [new]"
    store = TokenStore.write(
        documents(spark, rows), str(store_dir), spec, file_tokens=300
    )
    files = sorted(store_dir.glob("*.dac"))
    assert len(files) == store.files().count() > 16
    token_stream = []
    for file in files:
        with open_token_file(str(file)) as token_file:
            token_stream += token_file.tokens.read(0, len(token_file.tokens)).tolist()

    # Orphan files from failed tasks are not in the index, so they are never read.
    shutil.copy(files[0], store_dir / "part-000000-00000-lost.dac")
    stored = store.documents().orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    doc_ids, texts = zip(*rows)
    assert_same_rows(
        zip((row.doc_id for row in stored), ids),
        zip(doc_ids, reference_token_ids(spec, texts)),
    )
    assert [row.doc_id for row in stored] == sorted(
        doc_ids, key=lambda n: (n is not None, n or 0)
    )
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(map(len, ids))
    )
    assert sum(ids, []) == token_stream

    positions = spark.range(-97, len(token_stream) + 500, 97).toDF("position")
    assert_same_rows(store.tokens_at(positions), list(enumerate(token_stream))[::97])


def test_allows_empty_store_and_rejects_incomplete_store_or_existing_output(
    spark, spec, tmp_path
):
    empty_df = documents(spark, [])
    with pytest.raises(InputError, match="no finished token store"):
        TokenStore(spark, str(tmp_path)).documents()
    assert TokenStore.write(empty_df, str(tmp_path), spec).documents().count() == 0
    with pytest.raises(OutputExistsError):
        TokenStore.write(empty_df, str(tmp_path), spec)


def test_query_matches_full_text_tokenization(spark, spec, sample_dir):
    docs = (
        recipe.read_corpus_table(spark, sample_dir, "documents")
        .orderBy("doc_id")
        .collect()
    )
    ids = reference_token_ids(spec, [doc.text for doc in docs])
    expected = [
        (
            doc.doc_id,
            start,
            len(doc_tokens),
            zlib.crc32(np.array(doc_tokens, "<u4").tobytes()),
        )
        for doc, doc_tokens, start in zip(
            docs, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    actual = queries.token_files(spark, sample_dir)
    assert actual.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert_same_rows(actual, expected)
