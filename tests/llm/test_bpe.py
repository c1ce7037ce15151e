from __future__ import annotations

import gc
import hashlib
import random
import weakref
from pathlib import Path

import pytest
from tokenizers import Tokenizer as Library

from driftlens.llm import bpe
from tests.llm.helpers import documents

PIECES = ["a", "the", "ing", "'s", "'LL", "\u00c9", "\u00df", "\u03a3", "\u0391\u03a3 ", "\u0130", "\u4e2d", "1", "\u00bd",
          "<|endoftext|>", "<|", "</w>", " ", "\n", "\x85", "\xa0", "\x1c", "\u200b", "\U0001f600", "e\u0301", "_", "...", "\x00"]


@pytest.fixture(scope="module")
def pair():
    path = bpe.default_vocabulary()
    with open(path, encoding="utf-8") as file:
        return bpe.Tokenizer(file.read()), Library.from_file(path)


def test_random_texts_match_the_library(pair):
    ours, library = pair
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12)))
        assert ours.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_long_words_are_emitted_in_pieces(pair):
    ours, library = pair
    rng = random.Random(5)
    for letters, size in (("a", 5000), ("ab", 20_000), ("aeinrt", 20_000), ("\u00e9", 3000)):
        word = "".join(rng.choice(letters) for _ in range(size))
        assert ours.encode(word).tolist() == library.encode(word, add_special_tokens=False).ids


def test_decoder_joins_bytes_across_feeds(pair):
    ours, _ = pair
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        decoder = bpe.PlainTextDecoder(bpe.token_strings(file.read()))
    text = "caf\u00e9 \U0001f600 \u4e2d\u6587 "
    assert "".join(decoder.feed([i]) for i in ours.encode(text).tolist()) == text


def test_table_digests_match_the_library(spark, data_dir, pair):
    _, library = pair
    for folder in ("sf0.01", "odd"):
        got = {r.doc_id: tuple(r)[1:] for r in bpe.token_digests(spark, f"{data_dir}/{folder}").collect()}
        for row in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect():
            ids = library.encode(row.text or "", add_special_tokens=False).ids
            text = library.decode(ids, skip_special_tokens=False)
            assert got[row.doc_id] == (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), text)))


def test_readable_text_and_other_columns(spark):
    docs = documents(spark, [(1, None, "a"), (2, "", "b"), (3, "Hello, World", None), (3, "Hello, World", None)])
    path = bpe.default_vocabulary()
    rows = bpe.decode_ids(bpe.encode_documents(docs, path), path, readable=True).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == ["", "", "hello , world ", "hello , world "]
    assert [r.source for r in rows] == ["a", "b", None, None]
    assert bpe.encode_documents(documents(spark, []), path).count() == 0


def test_tokenizer_is_freed_with_its_broadcast(spark):
    source = bpe._Source(type("Shared", (), {"value": Path(bpe.default_vocabulary()).read_text(encoding="utf-8")})())
    loaded = weakref.ref(source.load(bpe.Tokenizer))
    assert source.load(bpe.Tokenizer) is loaded()
    del source
    gc.collect()
    assert loaded() is None
    assert bpe.vocabulary(spark, bpe.default_vocabulary()).shared is bpe.vocabulary(spark, bpe.default_vocabulary()).shared
